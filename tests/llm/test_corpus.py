"""Corpus operators against brute force on small rows; the texts are made up for the tests."""

import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tribuna.llm import (html_text, line_dedup, mixing, neighbours, packing, pitman_yor, quality_model, quality_rules,
                         similar_sets, url_filter)
from tribuna.llm.store import Scratch

DOC = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ko", "li", "mu", "te", "sor", "vin") for b in ("da", "no", "rim", "s", "pel", "tu")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def frame(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, "en", (sources or ["a"] * len(texts))[i], None) for i, t in enumerate(texts)], DOC)


ODD = [None, "", " \n\t ", "one", "one", prose(1, 30) + "\n" + prose(2, 30), prose(3, 3000), "é ß x" * 20, "a\x00b \x1f c"]


def test_similar_sets_match_brute_force(spark):
    rng, texts = random.Random(4), list(ODD)
    for base in range(12):
        words = prose(100 + base, rng.choice([3, 6, 12, 40, 120])).split()
        texts.append(" ".join(words))
        for _ in range(4):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = rng.choice(WORDS)
            texts.append(" ".join(changed[: len(changed) - rng.randint(0, 2)]).upper())
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        w = [x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for x in w]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_sets.link_similar(frame(spark, texts)).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("seed", range(3))
def test_edit_distance_matches_brute_force(seed):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(seed)
    for _ in range(1500):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(0, 9))) for _ in range(2))
        most = rng.randint(0, 4)
        assert line_dedup.edit_distance_within(a, b, most) == (distance(a, b) <= most)


def test_lines_repeated_or_nearly_so_go(spark):
    line = "every long line that comes back should go"
    texts = [f"first\n{line}\n\nend", f"{line}\nown words here", f"{line.replace('long', 'lung')}!\nfirst", None, ""]
    rows = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    left = "\n".join(r["text"] or "" for r in rows.values())
    assert left.split("\n").count("first") == 1 and "own words here" in left and left.count("should go") == 1
    assert rows[3]["text"] is None and rows[4]["text"] == "" and "\n\nend" in rows[0]["text"]


def test_first_of_nearly_equal_lines_stays(spark):
    lines = [prose(500 + i, 12) for i in range(12)]
    texts = ["\n".join(lines), "\n".join(f"{x}!" for x in lines)]
    rows = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert rows[0]["text"] == texts[0] and rows[1]["text"] == ""


@pytest.mark.parametrize("words", [60_000, 250_000])
def test_very_long_lines_are_compared_too(spark, words):
    line = prose(7, words)
    texts = [line, line[: len(line) // 2] + "#" + line[len(line) // 2 :]]
    rows = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert rows[0]["text"] == line and rows[1]["text"] == ""


def test_hashes_of_long_lines_equal_those_of_blocks(monkeypatch):
    texts = [prose(8, 100)]
    whole = line_dedup.line_keys(texts, 2)
    monkeypatch.setattr(line_dedup, "BLOCK_BYTES", 50)
    assert all((a == b).all() for a, b in zip(whole, line_dedup.line_keys(texts, 2)))


def test_mix_meets_its_targets(spark):
    texts = [prose(i, 5 + i % 40) for i in range(900)] + ["", None]
    sources = [("a", "b", "c", None)[min(3, i % 5)] for i in range(902)]
    docs = frame(spark, texts, sources)
    rows = mixing.mix_sources(docs, mixing.word_count(F.col("text")), mixing.plain_share(F.col("text"))).collect()
    assert len(rows) == len(texts)
    total, targets = sum(r["mix"]["size"] for r in rows), {r["source"]: r["mix"]["target"] for r in rows}
    assert math.isclose(sum(targets.values()), 1.5 * total)
    for source, target in targets.items():
        own = [r["mix"] for r in rows if r["source"] == source]
        assert abs(sum(m["taken"] for m in own) - target) <= max(m["size"] for m in own)
        assert target <= 2 * own[0]["source_size"] and all(m["taken"] <= 2 * m["size"] for m in own)


def test_packing_gives_every_token_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    texts = ODD + ["a  b \n c   ", "it's <|endoftext|> 12 ½", *[prose(i, 400) for i in range(12)]]
    sources = ["x" if i % 3 else "y" for i in range(len(texts) - 1)] + [None]
    rows = packing.pack(frame(spark, texts, sources), path, length=64).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    back, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["ids_crc32"] == zlib.crc32(r["ids"])
        back.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert back == ids
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_nearest_vectors_by_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 8)).astype(np.float32)
    vectors[100:140] = vectors[0]
    values = [v.tolist() for v in vectors] + [None, [0.0] * 8, [float("nan")] * 8, [1.0, None, *[0.0] * 6]]
    df = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = total = 0
    for q in range(0, 300, 20):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(300), -score))[:5]
        hits, total = hits + len(set(best) & set(found[q].values())), total + 5
    assert hits / total >= 0.9
    assert [found[0][i] for i in range(1, 6)] == [100, 101, 102, 103, 104]


def test_large_buckets_are_cut(spark, monkeypatch):
    vectors = 1 + 0.001 * np.random.default_rng(4).standard_normal((400, 8))
    meet = neighbours._meet

    def checked(batches, dimensions, most):
        def counted():
            held = {}
            for batch in batches:
                for bucket, visit in zip(batch.column("bucket").to_pylist(), batch.column("visit").to_pylist()):
                    held[bucket] = held.get(bucket, 0) + (not visit)
                assert max(held.values(), default=0) <= 60
                yield batch
        return meet(counted(), dimensions, most)

    monkeypatch.setattr(neighbours, "_meet", checked)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = neighbours.nearest(df, F.col("vec_id") == 7, rows_in_slice=20).orderBy("rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [r["vec_id"] for r in rows] == [i for i in np.argsort(-(unit @ unit[7])) if i != 7][:5]


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/x>menu</a></nav>
        <div class="cookie-notice">We use cookies, many, many, of them.</div><div id=main><h1>Head &amp; line</h1>
        <p>First paragraph, with   commas, and <b>bold</b> text.<p>Second one, longer, with more to say about it.</div>
        <div class="comments"><p>A reader's comment, long, with many, many commas, in it.</p></div><footer>foot</footer>"""
    assert html_text.main_text(page).split("\n") == [
        "Head & line", "First paragraph, with commas, and bold text.", "Second one, longer, with more to say about it."]
    assert [html_text.main_text(x) for x in (None, "", "<p", "<script>x")] == ["", "", html_text.main_text("<p"), ""]


ARTICLE = "<p>A text of some length, with commas, that people read.</p><p>And another, longer one, that says more.</p>"
READ = "A text of some length, with commas, that people read.\nAnd another, longer one, that says more."


@pytest.mark.parametrize("page, before, after", [
    ('<body><div class="content has-sidebar">%s</div>', "", ""),
    ('<body><nav>menu</nav><div class="page with-header"><h1>Title</h1>%s<div class="sidebar">Other, things</div></div>', "Title\n", ""),
    ("<body><h1>Title</h1><div>%s</div>", "Title\n", ""),
    ("<body><article>%s<figure><img><figcaption>What it shows</figcaption></figure></article>", "", "\nWhat it shows"),
    ('<body><div>%s</div><div class="comments"><p>Short, but, with, many, commas.</p></div>', "", ""),
])
def test_articles_are_kept_whatever_their_elements_are_called(page, before, after):
    assert html_text.main_text(page % ARTICLE) == before + READ + after


def test_new_columns_leave_those_of_the_input_alone(spark):
    docs = frame(spark, [prose(i, 30) for i in range(20)])
    text = F.col("text")
    mixed = mixing.mix_sources(docs.withColumn("mix", F.lit(1)), mixing.word_count(text), F.lit(1.0))
    pages = docs.select("doc_id", text.alias("html"), text, text.alias("url"), F.lit(1).alias("judged"), F.lit(1).alias("score"), F.lit(1).alias("lm"))
    measured = quality_rules.with_statistics(docs.withColumn("quality", F.lit(1)))
    found = [mixed, html_text.extract_text(pages), url_filter.judge_urls(pages, (("block", "net", "/"),)),
             quality_model.score(pages, np.zeros(9, np.float32)), pitman_yor.score_texts(pages, F.lit(False)),
             quality_rules.judge_quality(measured, measured.select("lang", "source", "statistics.*"))]
    for df, name in zip(found, ("mix", "text", "judged", "score", "lm", "quality")):
        rows = df.select(name, f"{name}_").collect()
        assert len(rows) == 20 and all(r[0] == 1 or name == "text" for r in rows)


def test_mix_of_rows_with_equal_keys_is_the_same_in_any_order(spark):
    rows = [(i // 6, prose(i, 5 + i % 17), "en", "a", None) for i in range(300)]
    taken = []
    for some in (rows, rows[::-1]):
        docs = spark.createDataFrame(some, DOC).repartition(3)
        mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")), F.lit(0.1), share=0.5)
        taken.append(sorted((r["text"], r["mix"]["taken"]) for r in mixed.collect()))
    assert taken[0] == taken[1]


def test_url_rules_and_models(spark):
    rules = (("block", "net", "/"), ("allow", "example.net", "/en/"))
    urls = [None, "no address", "http://A.Example.NET/en/1?x", "http://b.net/de/", "http://xnet/en/", "http://b.net"]
    urls += [f"http://site{i}.example.net/en/{i}" for i in range(40)] + [f"http://site{i}.spam.net/xx/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r["page_id"]: r["judged"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert (rows[0]["host"], rows[0]["path"], rows[0]["rule"]) == ("", "", None)
    assert rows[2]["rule"] == "example.net/en/" and rows[2]["verdict"] == "allow" and rows[2]["host"] == "a.example.net"
    assert rows[3]["verdict"] == "block" and rows[4]["rule"] is None and rows[5]["rule"] is None and len(rows) == len(urls)


def test_classifier_tells_held_out_texts(spark):
    good, bad = [prose(i, 60) for i in range(120)], [prose(i, 60).replace(" ", "### ") for i in range(200, 320)]
    rows = spark.createDataFrame([(t, int(k < 120)) for k, t in enumerate(good + bad)], "text string, label int")
    weights = quality_model.train(rows)
    fresh = frame(spark, [prose(900, 50), prose(901, 50).replace(" ", "### "), None])
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(fresh, weights).collect()}
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] <= 1


def test_language_model_beats_word_counts(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(("a b", "c d", "e f")) for _ in range(80)) for _ in range(60)] + ["new words", None]
    docs = frame(spark, texts).select("doc_id", "text")
    rows = {r["doc_id"]: r["lm"] for r in pitman_yor.score_texts(docs, F.col("doc_id") % 5 == 2, sent_values=4).collect()}
    train = [w for i, t in enumerate(texts) if i % 5 != 2 for w in [*(t or "").split(), None]]
    for i, text in enumerate(texts):
        tokens = [*(text or "").split(), None]
        base = sum(math.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in tokens)
        assert math.isclose(rows[i]["base_score"], base) and rows[i]["n_known"] == sum(w in train for w in tokens)
    assert sum(rows[i]["score"] for i in range(2, 60, 5)) > 0.8 * sum(rows[i]["base_score"] for i in range(2, 60, 5))


def test_language_model_learns_what_follows_rare_words(spark):
    rng, pairs = random.Random(2), [(f"left{i}", f"right{i}") for i in range(1500)]
    texts = [" ".join(w for p in rng.sample(pairs, 100) for w in p) for _ in range(100)]
    docs = frame(spark, texts).select("doc_id", "text")
    rows = [r["lm"] for r in pitman_yor.score_texts(docs, F.col("doc_id") % 5 == 2).where("doc_id % 5 = 2").collect()]
    # Half of the words follow from the one before.
    assert sum(r["score"] for r in rows) > 0.65 * sum(r["base_score"] for r in rows)


def test_pairs_of_words_are_counted_by_the_block():
    rng = np.random.default_rng(3)  # made-up hashes of words
    words = rng.integers(0, 1 << 64, 300, np.uint64)
    expected, rows = Counter(), []
    for _ in range(4):
        context, word = rng.choice(words, 40_000), rng.choice(words, 40_000)
        keys, first, n = np.unique(pitman_yor.pair_keys(context, word), return_index=True, return_counts=True)
        expected.update(dict(zip(keys.tolist(), n.tolist())))
        for single in (True, False):
            some = np.sort(words) if single else keys
            rows.append(pitman_yor.in_blocks(some, 56 if single else 52, single, context=context[first][: len(some)],
                                             word=some if single else word[first],
                                             counts=(np.ones(len(some)) if single else n).astype(np.uint64) << np.uint64(1)))
    assert all(r.num_rows <= 4096 for r in rows)  # far fewer than pairs
    table = pa.Table.from_batches(rows).sort_by("block")
    found = pa.Table.from_batches(pitman_yor.count_blocks(iter(table.to_batches(max_chunksize=7)))).to_pylist()
    pairs = {int(pitman_yor.pair_keys(*np.array([[r["context"]], [r["word"]]], np.int64).astype(np.uint64))[0]): r["n"]
             for r in found if r["context"] is not None}
    assert pairs == {k: n for k, n in expected.items() if n > 1}
    assert {r["word"] % (1 << 64): r["n"] for r in found if r["context"] is None} == dict.fromkeys(words.tolist(), 4)
    assert len(found) == len(pairs) + len(words)


def test_common_words_take_little_room_in_blocks():
    rng = np.random.default_rng(5)  # made-up hashes of words
    words = np.sort(rng.integers(0, 1 << 64, 400, np.uint64))
    context, word = rng.choice(words, 30_000), rng.choice(words, 30_000)
    keys, first, n = np.unique(pitman_yor.pair_keys(context, word), return_index=True, return_counts=True)
    counted = []
    for common in (words[:0], words[10:]):
        places = pitman_yor.Places(common)
        blocks = pitman_yor.in_blocks(keys, 52, False, context[first], word[first], n.astype(np.uint64) << np.uint64(1), places)
        counted.append((blocks.nbytes, pa.Table.from_batches(pitman_yor.count_blocks(iter([blocks]), places)).to_pylist()))
    assert counted[0][1] == counted[1][1] and counted[1][0] < 0.6 * counted[0][0]


def test_scratch_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "/shuffle_" in f}

    before = shuffled()
    table = Scratch(spark).stored(spark.range(1000).repartition(3, "id"), "numbers")
    end = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before and table.count() == 1000


@pytest.mark.parametrize("customers, rate", [(2, 0.7), (9, 3.0), (250, 40.0), (300, 40.0)])
def test_seatings_follow_their_distribution(customers, rate):
    ways = {1: 1.0}
    for n in range(1, customers):
        ways = {t: ways.get(t - 1, 0) + (n - 0.6 * t) * ways.get(t, 0) for t in range(1, n + 2)}
        most = max(ways.values())
        ways = {t: w / most for t, w in ways.items()}
    logs = {t: math.log(w) + t * math.log(0.6 * rate) for t, w in ways.items() if w > 0}
    weight = {t: math.exp(x - max(logs.values())) for t, x in logs.items()}
    mean = sum(t * w for t, w in weight.items()) / sum(weight.values())
    drawn = pitman_yor.seat(np.full(20_000, customers), np.full(20_000, rate), np.arange(20_000, dtype=np.uint64))
    assert abs(drawn.mean() - mean) < 0.02 * mean


def test_statistics_match_their_definitions():
    texts = [*ODD, "x y\nx y\n\nX y", "p q r s t u p q r s t v", "a#b $ c"]
    found = quality_rules.measure(pa.array(texts))
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 200 else None
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert found["n_words"][i] == len(words) and found["word_chars"][i] == sum(map(len, words))
        assert found["n_symbols"][i] == len(re.findall(r"[#*$%&|<>]", text))
        assert found["n_dup_lines"][i] == len(lines) - len(set(lines))
        assert repeated is None or found["n_repeat_words"][i] == len(repeated)


def test_quality_rules_reject_junk_only(spark):
    texts = [prose(i, 80) for i in range(400)] + [prose(i, 80).replace(" ", "### ") for i in range(40)] + [None, ""]
    docs = quality_rules.with_statistics(frame(spark, texts))
    rows = quality_rules.judge_quality(docs, docs.select("lang", "source", "statistics.*")).collect()
    assert {r["doc_id"] for r in rows if r["quality"]["kept"]} == set(range(400))


def plain_distances(x: np.ndarray, group: np.ndarray, prior: int = 50) -> np.ndarray:
    """The same estimate, group by group in memory."""
    def middle(values, share=0.5):
        return np.sort(values, axis=0)[max(0, math.ceil(share * len(values)) - 1)]

    def squares(rows, fit):
        return (((rows - fit[0]) @ np.linalg.inv(np.linalg.cholesky(fit[1] + floor)).T) ** 2).sum(1)

    floor = np.diag(np.square(quality_rules.LEAST_SPREAD))
    members = {"all": np.ones(len(x), bool), **{g: group == g for g in set(group)}}
    fits = None
    for _ in range(4):
        own = {}
        for g, chosen in members.items():
            rows = x[chosen]
            if fits is None:
                spread = 1.4826 * middle(abs(rows - middle(rows)))
                own[g] = len(rows), middle(rows), np.diag(spread**2)
            else:
                d2 = squares(rows, fits[g])
                rows = rows[d2 <= middle(d2, 0.75)]
                own[g] = len(rows), rows.mean(0), np.cov(rows.T, bias=True)
        fits = {g: [(n * own[g][i] + prior * own["all"][i]) / (n + prior) for i in (1, 2)] for g, (n, _, _) in own.items()}
    scale = {g: max(1, middle(squares(x[chosen], fits[g])) / quality_rules.CHI2_MEDIAN_5) for g, chosen in members.items()}
    out = np.zeros(len(x))
    for g, (n, _, _) in own.items():
        if g != "all":
            blended = (n * scale[g] + prior * scale["all"]) / (n + prior)
            out[members[g]] = np.sqrt(squares(x[members[g]], fits[g]) / blended)
    return out


def test_distances_of_small_and_large_groups_match_a_plain_computation(spark):
    texts = [prose(i, 40 + i % 50).replace("a", "A" if i % 7 == 0 else "a").replace("o", "0" if i % 11 == 0 else "o") for i in range(260)]
    sources = ["large" if i < 200 else "small" if i < 255 else f"tiny{i % 2}" for i in range(260)]
    docs = quality_rules.with_statistics(frame(spark, texts, sources))
    rows = quality_rules.judge_quality(docs, docs.select("lang", "source", "statistics.*")).orderBy("doc_id").collect()
    x = np.array([[r["statistics"][f] for f in quality_rules.FEATURES] for r in rows])
    assert np.allclose([r["quality"]["distance"] for r in rows], plain_distances(x, np.array(sources)), rtol=1e-6)


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [])
    assert similar_sets.link_similar(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert mixing.mix_sources(none, mixing.word_count(F.col("text")), F.lit(1.0)).count() == 0
    assert pitman_yor.score_texts(none.select("doc_id", "text"), F.lit(False)).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    measured = quality_rules.with_statistics(none)
    assert quality_rules.judge_quality(measured, measured.select("lang", "source", "statistics.*")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(pages, (("block", "net", "/"),)).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
