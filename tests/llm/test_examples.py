"""Piece encodings, fill-in-the-middle examples and the prefix trie against brute force; all texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tribuna.llm import fill_middle, piece_spans, prefix_trie

ODD = [None, "", " ", " \n\t ", "a", "▁ ▁a", "é ß x" * 20, "a\x00b \x1f c", "日本　ﬁ½ é ​①ｶﾞ ", "x <P> y", "word " * 5000]


def texts(count: int, letters: str) -> list:
    rng = random.Random(5)
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_librarys_and_cover_the_text(spark, model):
    import sentencepiece
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = list(enumerate(texts(300, "ab  \n日ﬁé▁")))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, pieces string")
    found = piece_spans.encode_spans(docs, model).select("doc_id", "pieces", "pieces_.*")
    found = {r["doc_id"]: r for r in piece_spans.decode_ids(found, model).collect()}
    for i, text in rows:
        text, row = text or "", found[i]
        ids = processor.encode(text, add_bos=True, add_eos=True)
        assert row["n_ids"] == len(ids) and row["pieces"] == "kept" and row["decoded"] == processor.decode(ids)
        places = row["places"]
        assert places == sorted(places) and len(places) == len(ids) + 1
        data = text.encode()
        for k, piece in enumerate(ids):
            if not processor.is_byte(piece) and piece > 2:
                span = data[places[k] : places[k + 1]].decode()
                assert processor.id_to_piece(piece) in (span.replace(" ", "▁"), "▁" + span.replace(" ", "▁"))


def test_texts_are_cut_into_blocks_without_changing_ids(model, monkeypatch):
    encoder = piece_spans.SpanEncoder(model)
    whole = [encoder.encode(t or "") for t in texts(200, "ab  \n▁")]
    monkeypatch.setattr(piece_spans, "BLOCK", 8)
    assert all((a == b).all() for t, w in zip(texts(200, "ab  \n▁"), whole) for a, b in zip(w, encoder.encode(t or "")))


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("prefix, trim, escape", [(True, True, True), (False, False, True), (True, False, False)])
def test_character_maps_match_the_librarys_normaliser(model, rule, prefix, trim, escape):
    import sentencepiece
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=prefix, remove_extra_whitespaces=trim,
                                                       escape_whitespaces=escape)
    encoder = piece_spans.SpanEncoder(model)
    encoder.map = piece_spans.CharacterMap(dict(piece_spans._fields(normaliser.serialized_normalizer_spec()))[2])
    encoder.prefix, encoder.trim, encoder.escape = prefix, trim, escape
    for text in texts(500, "abA  \n日ﬁé½é​▁　①ｶﾞ"):
        text = text or ""
        normal, source = encoder.normalise(text)
        wanted, places = normaliser.normalize(text, with_offsets=True) if hasattr(normaliser, "normalize") else normaliser.Normalize(text, with_offsets=True)
        starts = np.cumsum([0] + [len(c.encode()) for c in normal.decode()])
        assert normal.decode() == wanted and source[starts].tolist() == [len(text[:p].encode()) for p in places]


def test_examples_match_their_definition_and_give_the_text_back(spark):
    rows = list(enumerate(texts(400, "ab é日\n\t  x\x0b\x00")))
    docs = fill_middle.move_middle(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, example int"))
    back = fill_middle.restored(F.col("example_.output"), F.col("example_.form")).alias("back")
    forms = set()
    for r in docs.select("doc_id", "text", "example_.*", back).collect():
        text = r["text"] or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digits = hashlib.sha256(f"42:{r['doc_id']}".encode()).hexdigest()
        h = [int(digits[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        first, middle, last = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        plain = not text or "<P>" in text or h[2] % 100 >= 50
        form = "plain" if plain else "spm" if h[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{first}<S>{last}<M>{middle}", "spm": f"<S>{last}<P>{first}<M>{middle}"}[form]
        forms.add(form)
        assert (r["n"], r["form"], r["output"], r["back"]) == (len(units), form, output, text)
        assert (r["prefix_chars"], r["middle_chars"]) == ((None, None) if plain else (len(first), len(middle)))
    assert forms == {"plain", "psm", "spm"}


def brute_trie(conversations: dict) -> list:
    """Nodes by listing every beginning of every conversation (a list of role and text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    nodes = []
    for k, m in members.items():
        under = [x for x in members if x[: len(k)] == k]
        ends = ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(k))
        children = [x for x in under if len(x) == len(k) + 1]
        leaves = [x for x in under if not any(y[:-1] == x for y in under if y)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in under if x)
        nodes.append((min(m), len(k), min(members[k[:-1]]) if k else None, len(m), len(children), len(leaves), saved,
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=lambda n: n[:2])


@pytest.mark.parametrize("most", [12, 50_000])
def test_trie_matches_brute_force(spark, most):
    rng = random.Random(6)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.choice([0, 1, 2, 3, 4]))] for c in range(-5, 60)}
    long = [("user", str(i % 7)) for i in range(90)]
    conversations |= {100: long, 101: long, 102: long[:50] + [("user", "other")], 103: long}
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], "conv_id long, turn int, role string, text string, node string")
    members = spark.createDataFrame([(c,) for c in [*conversations, None, 3]], "conv_id long")
    found = prefix_trie.prefix_trie(turns, members, most).collect()
    assert sorted(map(tuple, found), key=lambda n: n[:2]) == brute_trie(conversations)


def test_long_conversations_are_hashed_in_runs(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN", 4)
    conversations = {c: [("user", str(min(i, c))) for i in range(11)] for c in range(6)}
    rows = [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(map(tuple, found), key=lambda n: n[:2]) == brute_trie(conversations)


@pytest.mark.parametrize("seed", range(5))
def test_sums_over_subtrees(seed):
    rng = np.random.default_rng(seed)
    size = [1, 2, 40, 300, 300][seed]
    parent = np.array([-1 if i == 0 or rng.random() < 0.05 else int(rng.integers(max(0, i - 1 - seed), i)) for i in range(size)])
    own, weight = rng.integers(0, 9, (size, 2)), np.ones(size, np.int64)
    sums = own.copy()
    for i in reversed(range(size)):
        if parent[i] >= 0:
            sums[parent[i]] += sums[i]
            weight[parent[i]] += weight[i]
    assert (prefix_trie.centroid_sums(parent, weight, own) == sums).all()


def test_empty_tables(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert piece_spans.encode_spans(docs, model).count() == 0 and fill_middle.move_middle(docs).count() == 0
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
