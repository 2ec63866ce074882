"""Scoring texts with a hierarchical Pitman-Yor language model.

The next word depends on the word before it. Every word is a context, every context is a restaurant, and all of them
share one parent: a word's customers sit at tables, and each table is a customer of the parent. What was never seen
after a word is thus as likely as the parent makes it. A new table of the parent is a word never seen in training; all
such words are one outcome.

Seatings are sampled by Gibbs. Given a gamma variable for each restaurant, the numbers of tables of its words do not
depend on each other, so every pair of words is sampled for itself, wherever it lies, and no task has to hold a
restaurant. Pairs seen once have one table and need no sampling. Text is scored with the seatings averaged over the
samples after the burn-in.

Only pairs seen twice or more are kept, and those seen once that a text held out asks for. A text that was learned holds
its own pairs, so one of them that is not kept was seen exactly once; in a text held out it was never seen. How many
pairs seen once begin or end with a word follows from the word's count. Values of the commonest words and pairs are sent
to the tasks, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tribuna.llm.shared_keys import sieve
from tribuna.llm.store import Scratch, free_name
from tribuna.llm.words import MIX, mixed, small_batches, words_of

SENT = 1 << 20  # words, and pairs, whose values are sent to the tasks: 36 MB at most
DISCOUNT, STRENGTH = 0.6, 2.0
END = np.uint64(0x5EED0F7EC7)  # key of the end of a text, which counts as a word and comes before the first one
WIDTHS = (4, 16, 64, 256)  # up to the last number of customers, tables are drawn from their exact distribution


@dataclass
class Tokens:
    key: np.ndarray
    row: np.ndarray


def tokens_of(column: pa.Array) -> Tokens:
    """Words of each text and then its end."""
    words, rows = words_of(column), len(column)
    ends = words.bounds(rows)[1:] + np.arange(rows)
    is_word = np.ones(len(words.key) + rows, bool)
    is_word[ends] = False
    key, row = np.full(len(is_word), END), np.zeros(len(is_word), np.int64)
    key[is_word], row[is_word], row[ends] = words.key, words.row, np.arange(rows)
    return Tokens(key, row)


class Places:
    """Finds hashes in a sorted array, starting from where their leading bits first occur."""

    def __init__(self, among: np.ndarray):
        bits = max(1, len(among).bit_length())
        self.among, self.shift = np.append(among, ~np.uint64(0)), np.uint64(64 - bits)
        self.first = np.searchsorted(among, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or the length of the array where it is absent."""
        at = self.first[keys >> self.shift]
        found = self.among[at]
        behind = np.flatnonzero(found < keys)
        while len(behind):
            at[behind] += 1
            found[behind] = self.among[at[behind]]
            behind = behind[found[behind] < keys[behind]]
        return np.where(found == keys, at, len(self.among) - 1)


def contexts_of(tokens: Tokens) -> np.ndarray:
    """The word before each token; every text follows an end."""
    return np.concatenate([[END], tokens.key[:-1]]).astype(np.uint64)[: len(tokens.key)]


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (context << np.uint64(1) | context >> np.uint64(63)) ^ word


PAIR = "(shiftleft(context, 1) | shiftrightunsigned(context, 63)) ^ word"  # the same in SQL


NO_WORDS = Places(np.zeros(0, np.uint64))


def in_blocks(keys: np.ndarray, shift: int, single: bool, context: np.ndarray, word: np.ndarray, counts: np.ndarray,
              common: Places = NO_WORDS) -> pa.RecordBatch:
    """One row for each range of the ascending `keys`, with the values of all its pairs, or single words, in binary columns.

    Nearly all pairs of words are seen once, so Spark moves them by the block and not as a row each. Blocks of single
    words have negative numbers. A word among the `common` ones takes two bytes, its place there; the hashes of the others
    are in `rest`.
    """
    block = (keys >> np.uint64(shift)).astype(np.int32)
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    words = word[:, None] if single else np.stack([context, word], 1)
    places = common.find(words.ravel()).reshape(words.shape)
    absent = places == len(common.among) - 1
    ends = np.append(starts, len(keys))
    rest_ends = np.append(0, np.cumsum(absent.sum(1)))[ends]
    columns = {"places": (places.astype(np.uint16), ends * words.shape[1]), "rest": (words[absent], rest_ends), "counts": (counts.astype(np.uint32), ends)}
    packed = [pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((to * values.itemsize).astype(np.int32)), pa.py_buffer(values)])
              for values, to in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(~block[starts] if single else block[starts]), *packed], ["block", *columns])


def unpacked(column: pa.Array, kind: type) -> np.ndarray:
    """The values of all rows of a binary column."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view(kind)


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows that come sorted by block so that no block is divided, and words never come with pairs."""
    held = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
            block = rows.column("block").to_numpy()
            last = int(np.searchsorted(block, block[-1]))
            pairs = min(last, int(np.searchsorted(block, 0)))
            yield from (rows.slice(start, end - start) for start, end in ((0, pairs), (pairs, last)) if end > start)
            held = [rows.slice(last)]
    yield from held


def count_blocks(batches: Iterator[pa.RecordBatch], common: Places = NO_WORDS) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each word and pair, and leave out pairs seen once that no text held out asks for."""
    for batch in whole_blocks(batches):
        single = batch.column("block")[0].as_py() < 0
        places, counts = unpacked(batch.column("places"), np.uint16), unpacked(batch.column("counts"), np.uint32)
        words = common.among[places]
        words[places == len(common.among) - 1] = unpacked(batch.column("rest"), np.uint64)
        context, word = words.reshape(len(counts), -1)[:, [0, -1]].T
        keys = word if single else pair_keys(context, word)
        order = np.argsort(keys)
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        n = np.add.reduceat(counts[order] >> 1, first, dtype=np.int64)
        asked = np.bitwise_or.reduceat(counts[order] & 1, first).astype(bool)
        kept = (n > 1) | (n == 1) & (asked | single)
        at = order[first[kept]]
        before = pa.nulls(len(at), pa.int64()) if single else pa.array(context[at].astype(np.int64))
        yield pa.RecordBatch.from_arrays([before, pa.array(word[at].astype(np.int64)), pa.array(n[kept]), pa.array(asked[kept])],
                                         ["context", "word", "n", "asked"])


def uniform(key: np.ndarray, step: int) -> np.ndarray:
    """Random numbers between 0 and 1 that depend on key and step only, so a repeated task draws the same."""
    return ((mixed(mixed(key + np.uint64(step)) + MIX) >> np.uint64(11)) + 0.5) / (1 << 53)


def normal(key: np.ndarray, step: int) -> np.ndarray:
    return np.sqrt(-2 * np.log(uniform(key, step))) * np.cos(2 * np.pi * uniform(key, step + 1))


def gamma(shape: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Gamma variables for shapes above 1, by Marsaglia and Tsang."""
    out, open_, step = np.zeros(len(shape)), np.arange(len(shape)), 100
    while len(open_):
        d = shape[open_] - 1 / 3
        z = normal(key[open_], step)
        v = np.maximum(1 + z / np.sqrt(9 * d), 1e-9) ** 3
        taken = (v > 1e-20) & (np.log(uniform(key[open_], step + 2)) < z * z / 2 + d - d * v + d * np.log(v))
        out[open_[taken]] = (d * v)[taken]
        open_, step = open_[~taken], step + 3
    return out


def _log_ways(most: int) -> np.ndarray:
    """log of the weight of all ways to seat n customers (rows) at t tables (columns, from 1)."""
    ways = np.full((most + 1, most), -np.inf)
    ways[1, 0] = 0
    tables = np.arange(1, most + 1)
    for n in range(1, most):
        with np.errstate(divide="ignore"):
            joined = ways[n] + np.log(np.maximum(n - DISCOUNT * tables, 0))
        ways[n + 1] = np.logaddexp(joined, np.append(-np.inf, ways[n, :-1]))
    return ways


LOG_WAYS = _log_ways(WIDTHS[-1])


def seat(customers: np.ndarray, rate: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Tables of each group of customers of one word: t of them have the weight of all ways to seat the group at t
    tables, times (DISCOUNT * rate) ** t.

    Very large groups take the normal approximation around the saddle point.
    """
    tables, least = np.ones(len(customers), np.int64), 1
    for width in WIDTHS:
        at = np.flatnonzero((customers > least) & (customers <= width))
        least = width
        for some in np.array_split(at, len(at) * width // (1 << 20) + 1):
            if len(some):
                weight = LOG_WAYS[customers[some], :width] + np.log(DISCOUNT * rate[some])[:, None] * np.arange(1, width + 1)
                sums = np.cumsum(np.exp(weight - weight.max(1, keepdims=True)), 1)
                tables[some] = 1 + (sums < (uniform(key[some], 0) * sums[:, -1])[:, None]).sum(1)
    at = np.flatnonzero(customers > least)
    if len(at):
        # The number of tables is a Poisson variable, their sizes are alike; both are tilted to give n customers.
        n, b = customers[at].astype(float), rate[at]
        low, high = np.full(len(at), -300.0), np.zeros(len(at))
        for _ in range(60):
            y = (low + high) / 2
            more = np.log(b * DISCOUNT) + np.log(-np.expm1(y)) + (DISCOUNT - 1) * y > np.log(n)
            low, high = np.where(more, y, low), np.where(more, high, y)
        y, z = np.exp(low), -np.expm1(low)
        first = b * -np.expm1(DISCOUNT * low)
        spread = first - n * y / (y + (1 - DISCOUNT) * z)
        mean = first + (1 - DISCOUNT) * z / 2 / (y + (1 - DISCOUNT) * z) ** 2
        drawn = mean + np.sqrt(np.maximum(spread, 0)) * normal(key[at], 0)
        tables[at] = np.clip(np.rint(drawn), 1, customers[at]).astype(np.int64)
    return tables


def least_count(counts: DataFrame, most: int) -> int:
    """The smallest count that at most `most` rows reach; `counts` has a column `n`."""
    rows, least = 0, None
    for r in counts.groupBy("n").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("n")).toLocalIterator():
        rows += r["rows"]
        if rows > most:
            return r["n"] + 1
        least = r["n"]
    return max(1, least or 1)


def sample_seatings(pairs: DataFrame, words: DataFrame, least: int, scratch: Scratch, burn_in: int = 3, samples: int = 4,
                    seed: int = 5) -> tuple[DataFrame, DataFrame, float, float, float]:
    """Seatings of the repeated pairs, averaged over the samples.

    `pairs` has context, word and n (2 or more); `words` has every word and its n. Values of words seen `least` times or
    more are sent to the tasks. Returns the pairs with `tables`; the words that they are made of, with the `tables` of
    their restaurant and their `chance` in the parent; and three numbers: the chance of a word never seen, and a and b,
    where a * n - b is the chance of any other word.
    """
    long = F.lit(0).cast("long")
    ends = F.explode(F.array(F.struct(F.col("context").alias("word"), F.col("n").alias("begun"), long.alias("ended")),
                             F.struct("word", long.alias("begun"), F.col("n").alias("ended"))))
    # Of a word's n customers, and of its n places in the parent's rooms, those in repeated pairs are sampled.
    fixed = scratch.stored(
        pairs.select(ends.alias("end")).select("end.*").groupBy("word").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
        .join(words.select("word", "n"), "word").select("word", "n", (F.col("n") - F.col("begun")).alias("begun"),
                                                        (F.col("n") - F.col("ended")).alias("ended")), "sampled-words")
    counts = (F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2))
    total, kinds, *few = words.agg(*counts).first()
    sampled, _, *few_sampled = fixed.agg(*counts).first()
    others, once_other, twice_other = total - sampled, few[0] - few_sampled[0], few[1] - few_sampled[1]

    # At first every customer has a table of its own.
    sums = fixed.select("word", (F.col("n") - F.col("begun")).alias("tables"), (F.col("n") - F.col("ended")).alias("customers"))
    seated = pairs.select("context", "word", "n", F.lit(0).cast("long").alias("kept"), F.lit(None).cast("boolean").alias("rare"))
    means = fixed.select("word", F.lit(0.0).alias("kept_tables"), F.lit(0.0).alias("kept_chance"))
    unseen = slope = offset = 0.0
    kind = "context long, word long, n long, tables long, kept long, rare boolean"
    for sweep in range(burn_in + samples + 1):
        keeps = sweep > burn_in
        salt = mixed(np.array([seed * 1000 + sweep], np.uint64))[0]
        parts = (fixed.select("word", "n", F.col("begun").alias("tables"), F.col("ended").alias("customers"), F.lit(0.0).alias("kept_tables"), F.lit(0.0).alias("kept_chance"))
                 .unionByName(sums, allowMissingColumns=True).unionByName(means, allowMissingColumns=True))
        rooms = scratch.stored(parts.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", "tables", "customers", "kept_tables", "kept_chance")]), "restaurants")
        customers, once, twice = rooms.agg(F.coalesce(F.sum("customers"), F.lit(0)), F.count_if(F.col("customers") == 1),
                                           F.count_if(F.col("customers") == 2)).first()
        customers, once, twice = customers + others, once + once_other, twice + twice_other
        # The parent's words have one table each; a new table there is a word never seen.
        discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
        rooms = rooms.withColumn("chance", (F.col("customers") - discount) / (STRENGTH + customers))
        if keeps:
            unseen += (STRENGTH + discount * kinds) / (STRENGTH + customers) / samples
            slope, offset = slope + 1 / (STRENGTH + customers) / samples, offset + discount / (STRENGTH + customers) / samples
            rooms = rooms.withColumns({"kept_tables": F.col("kept_tables") + F.col("tables") / samples,
                                       "kept_chance": F.col("kept_chance") + F.col("chance") / samples})
        means = rooms.select("word", "kept_tables", "kept_chance")
        if sweep == burn_in + samples:
            break

        common = rooms.where(F.col("n") >= least).select("word", "tables", "chance").toArrow()
        keys = common["word"].to_numpy().astype(np.uint64)
        order = np.argsort(keys)
        sent = pairs.sparkSession.sparkContext.broadcast((keys[order], common["tables"].to_numpy()[order], common["chance"].to_numpy()[order]))

        def seat_all(batches: Iterator[pa.RecordBatch], sent=sent, salt: np.uint64 = salt, keeps: bool = sweep >= burn_in) -> Iterator[pa.RecordBatch]:
            keys, sizes, chances = sent.value
            places, names = Places(keys), ["context", "word", "n", "tables", "kept", "rare"]
            begun, ended = np.zeros(len(keys) + 1, np.int64), np.zeros(len(keys) + 1, np.int64)

            def summed(word: np.ndarray, tables: np.ndarray, customers: np.ndarray) -> pa.RecordBatch:
                none = pa.nulls(len(word), pa.int64())
                return pa.RecordBatch.from_arrays([none, pa.array(word.astype(np.int64)), none, pa.array(tables), pa.array(customers),
                                                   pa.nulls(len(word), pa.bool_())], names)

            for batch in batches:
                context, word = (batch.column(c).to_numpy().astype(np.uint64) for c in ("context", "word"))
                n, kept = batch.column("n").to_numpy(), batch.column("kept").to_numpy()
                c, w = places.find(context), places.find(word)
                size, chance = (batch.column(x).to_numpy(zero_copy_only=False).astype(float) for x in ("size", "chance"))
                size, chance = np.where(c < len(keys), np.append(sizes, 0)[c], size), np.where(w < len(keys), np.append(chances, 0)[w], chance)
                rare = (c == len(keys)) | (w == len(keys))
                rooms_met, first, at = np.unique(context, return_index=True, return_inverse=True)
                rates = gamma(STRENGTH / DISCOUNT + size[first], rooms_met ^ salt)[at] * chance
                tables = seat(n, rates, mixed(pair_keys(context, word)) ^ salt)
                if keeps:
                    yield pa.RecordBatch.from_arrays([*batch.select(names[:3]).columns, pa.array(tables), pa.array(kept + tables), pa.array(rare)], names)
                begun += np.bincount(c, tables, len(begun)).astype(np.int64)
                ended += np.bincount(w, tables, len(ended)).astype(np.int64)
                far_c, far_w = np.flatnonzero(c == len(keys)), np.flatnonzero(w == len(keys))
                yield summed(np.concatenate([context[far_c], word[far_w]]), np.concatenate([tables[far_c], np.zeros(len(far_w), np.int64)]),
                             np.concatenate([np.zeros(len(far_c), np.int64), tables[far_w]]))
            some = np.flatnonzero((begun + ended)[:-1])
            yield summed(keys[some], begun[some], ended[some])

        # Pairs with a word that is not sent get its values by a join; before the first sweep, which ones is not known.
        rest = rooms.where(F.col("n") < least)
        if sweep == 0:
            seated = scratch.stored(mark_rare(seated, sent), "marked-pairs")
        near = seated.where("not rare").select("context", "word", "n", "kept", F.lit(None).cast("long").alias("size"), F.lit(None).cast("double").alias("chance"))
        far = (seated.where("rare").select("context", "word", "n", "kept")
               .join(rest.select(F.col("word").alias("context"), F.col("tables").alias("size")), "context", "left")
               .join(rest.select("word", "chance"), "word", "left").select(near.columns))
        table = scratch.stored(near.unionByName(far).mapInArrow(seat_all, kind), "seatings")
        sent.destroy()  # every executor has a copy on disk
        if sweep >= burn_in:  # until then only the sums matter, as every sweep seats all anew
            seated = table.where("context is not null")
            scratch.delete("marked-pairs")
        sums = table.where("context is null").select("word", "tables", F.col("kept").alias("customers"))

    return (seated.select("context", "word", "n", (F.col("kept") / samples).alias("tables")),
            means.select("word", F.col("kept_tables").alias("tables"), F.col("kept_chance").alias("chance")), unseen, slope, offset)


def mark_rare(pairs: DataFrame, sent: Broadcast) -> DataFrame:
    """Set `rare` for pairs with a word that is not among those sent."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(sent.value[0])
        for batch in batches:
            absent = [places.find(batch.column(c).to_numpy().astype(np.uint64)) == len(sent.value[0]) for c in ("context", "word")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(absent[0] | absent[1])], batch.schema.names)

    return pairs.mapInArrow(marked, pairs.schema)


def common_words(texts: DataFrame) -> np.ndarray:
    """Ascending hashes of words that are common in some of the texts, as many as two bytes can number.

    They only make the counts take less room on their way: whichever they are, every word of every text is counted.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 4 << 20):
            keys, n = np.unique(tokens_of(batch.column("text")).key, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], ["word", "n"])

    found = (texts.select("text").sample(0.02, seed=1).mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n")).limit((1 << 16) - 1).select("word").toArrow())
    return np.sort(found["word"].to_numpy().astype(np.uint64))


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", sent_values: int = SENT) -> DataFrame:
    """Replace `text` by a struct `lm`: n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    The model learns from the rows that `held_out` leaves, and scores all. `base_score` is that of single words with
    one added to every count. A null or empty text is its end alone. Repeated rows count, and are scored, each for
    itself; `docs` needs at least one other column. If nothing is left to learn from, every word is unknown. An empty table
    gives an empty result. If `docs` has a column `lm`, the new one gets underscores. `sent_values` bounds how many words,
    and how many pairs, are sent to the tasks.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    out = free_name(docs, "lm")
    texts = docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"),
                        F.coalesce(~held_out, F.lit(False)).alias("learned"))

    common = spark.sparkContext.broadcast(common_words(texts))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(common.value)
        for batch in small_batches(batches, "text", 4 << 20):
            tokens = tokens_of(batch.column("text"))
            context, learned = contexts_of(tokens), batch.column("learned").to_numpy(zero_copy_only=False)[tokens.row]
            for single in (True, False):
                keys, first, at = np.unique(tokens.key if single else pair_keys(context, tokens.key), return_index=True, return_inverse=True)
                n = np.bincount(at, learned, len(first)).astype(np.uint64)
                yield in_blocks(keys, 56 if single else 52, single, context[first], tokens.key[first],
                                n << np.uint64(1) | (n < np.bincount(at)), places)

    counts = scratch.stored(
        texts.select("text", "learned").mapInArrow(counted, "block int, places binary, rest binary, counts binary")
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(lambda batches: count_blocks(batches, Places(common.value)), "context long, word long, n long, asked boolean"), "word-counts")
    common.destroy()
    words, pairs = counts.where("context is null").select("word", "n", "asked"), counts.where("context is not null")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = least_count(words, sent_values)
    repeated, sampled, unseen, slope, offset = sample_seatings(pairs.where("n > 1"), words, least, scratch)

    # A word is a context as often as it occurs, so its restaurant has that many customers.
    tables, n = F.coalesce("tables", "n"), F.col("n")
    values = scratch.stored(words.where("n > 1 or asked").join(sampled, "word", "left").select(
        "word", "n", ((STRENGTH + DISCOUNT * tables) / (STRENGTH + n)).alias("back"),
        F.coalesce("chance", n * slope - offset).alias("chance")), "word-values")
    owned = scratch.stored(repeated.unionByName(pairs.where("n = 1").select("context", "word", "n", F.lit(1.0).alias("tables"))).select(
        F.expr(PAIR).alias("pair"), "n", (n - DISCOUNT * F.col("tables")).cast("float").alias("own")), "pair-values")
    scratch.delete("word-counts", "sampled-words", "restaurants", "seatings")
    least_pair = least_count(owned, sent_values)

    def commonest(table: DataFrame, key: str, least: int) -> list[np.ndarray]:
        found = table.where(n >= least).toArrow()
        keys = found[key].to_numpy().astype(np.uint64)
        order = np.argsort(keys)
        return [keys[order], *[found[c].to_numpy()[order] for c in found.column_names if c != key]]

    sent = spark.sparkContext.broadcast((commonest(values, "word", least), commonest(owned, "pair", least_pair)))
    is_stored = sieve(values.where(n < least).select("word").union(owned.where(n < least_pair).select("pair")), "word")
    base_of_none = float(-np.log10(total + kinds + 1))
    # Values of words that are not stored: never seen, and seen once.
    backs, chances = np.array([1.0, (STRENGTH + DISCOUNT) / (STRENGTH + 1)]), np.array([unseen, slope - offset])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (keys, seen_of, back_of, chance_of), (pair_of, _, own_of) = sent.value
        places, pair_places = Places(keys), Places(pair_of)
        seen_of, back_of, chance_of, own_of = (np.append(x, 0) for x in (seen_of, back_of, chance_of, own_of))
        start = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches, "text", 1 << 20):
            rows, tokens = batch.num_rows, tokens_of(batch.column("text"))
            is_learned = batch.column("learned").to_numpy(zero_copy_only=False).astype(np.int64)
            number, learned = start + 2 * np.arange(rows) + is_learned, is_learned[tokens.row]  # texts that were learned have odd numbers
            context = contexts_of(tokens)
            pair = pair_keys(context, tokens.key)
            w, p = places.find(tokens.key), pair_places.find(pair)
            c = np.concatenate([places.find(np.array([END])), w[:-1]])
            no_w, no_c = w == len(keys), c == len(keys)
            seen, chance = np.where(no_w, learned, seen_of[w]), np.where(no_w, chances[learned], chance_of[w])
            size, back = np.where(no_c, learned, seen_of[c]), np.where(no_c, backs[learned], back_of[c])
            own = np.where(p == len(pair_of), learned * (1 - DISCOUNT), own_of[p])
            # What may be stored but was not sent is looked up; each row of `docs` adds one row with the sums of the rest.
            no_w[no_w] = is_stored(tokens.key[no_w].astype(np.int64))
            no_c[no_c] = is_stored(context[no_c].astype(np.int64))
            open_ = no_w | no_c
            unsure = np.flatnonzero(~open_ & (p == len(pair_of)))
            open_[unsure] = is_stored(pair[unsure].astype(np.int64))
            # Until its pair is looked up, a token counts as if the pair were not stored: `share` / (STRENGTH + size) is its chance.
            rare = no_w | no_c
            share = (learned * (1 - DISCOUNT) + back * chance * (STRENGTH + size)).astype(np.float32)
            score = np.where(rare, 0, np.log10(np.where(open_, share / (STRENGTH + size), own / (STRENGTH + size) + back * chance)))
            base = np.where(no_w, 0, np.log10(seen + 1.0) + base_of_none)
            sums = [np.bincount(tokens.row, x, rows) for x in (np.ones(len(pair)), ~no_w & (seen > 0), base, score)]
            left = np.flatnonzero(open_)
            rare, none = rare[left], pa.nulls(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(number), *[pa.array(s) for s in sums], none, none, none, *[pa.nulls(rows, pa.float32())] * 4], names)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(left), batch.column("row").type), pa.array(number[tokens.row[left]]), *[pa.nulls(len(left), pa.float64())] * 4,
                 pa.array(pair[left].astype(np.int64)), pa.array(context[left].astype(np.int64), mask=~no_c[left]),
                 pa.array(tokens.key[left].astype(np.int64), mask=~no_w[left]), pa.array(share[left], mask=rare),
                 *[pa.array(x[left].astype(np.float32), mask=~rare) for x in (size, back, chance)]], names)
            start += 2 * rows

    names = ["row", "number", "tokens", "known", "base", "score", "pair", "context", "word", "share", "size", "back", "chance"]
    kind = texts.schema["row"].dataType.simpleString()
    parts = scratch.stored(texts.mapInArrow(scored, f"row {kind}, number long, tokens double, known double, base double, score double, pair long, "
                                            "context long, word long, share float, size float, back float, chance float"), "scored-parts")
    sent.destroy()
    # Rows with a rare word need its values first. Where only one of the two is rare, the other joins by a key that
    # matches nothing and is spread evenly.
    asked, learned = parts.where("pair is not null"), F.col("number") % 2
    before, after = values.alias("b"), values.alias("a")
    size, chance = F.coalesce("b.n", "t.size"), F.coalesce("b.back", "t.back") * F.coalesce("a.chance", "t.chance")
    looked_up = (asked.where("share is null").select("number", "pair", "context", "word", "size", "back", "chance").alias("t")
                 .join(before, F.coalesce("t.context", "t.pair") == F.col("b.word"), "left")
                 .join(after, F.coalesce("t.word", "t.pair") == F.col("a.word"), "left")
                 .select("number", "pair", (learned * (1 - DISCOUNT) + chance * (STRENGTH + size)).cast("float").alias("share"),
                         F.when(F.col("t.word").isNotNull(), F.coalesce("a.n", learned)).alias("seen"), (STRENGTH + size).alias("size")))
    sure = asked.where("share is not null").select("number", "pair", "share", F.lit(None).cast("long").alias("seen"), F.lit(None).cast("double").alias("size"))
    # A stored pair changes the share of its token. These rows are many and hold little, as all of them are shuffled.
    more = F.coalesce(F.log10(1 + (F.col("own") - learned * (1 - DISCOUNT)) / F.col("share")), F.lit(0.0))
    found = sure.unionByName(looked_up).join(owned.select("pair", "own"), "pair", "left").where("own is not null or size is not null").select(
        "number", (F.col("seen") > 0).cast("double").alias("known"), (F.log10(F.col("seen") + 1) + base_of_none).alias("base"),
        (more + F.coalesce(F.log10(F.col("share") / F.col("size")), F.lit(0.0))).alias("score"))
    found = scratch.stored(found.groupBy("number").agg(*[F.sum(c).alias(c) for c in ("known", "base", "score")]), "looked-up")
    scratch.delete("word-values", "pair-values")
    whole = parts.where("pair is null").select("row", "number", "tokens", "known", "base", "score")
    return (whole.unionByName(found, allowMissingColumns=True).groupBy("number").agg(
        F.max_by("row", F.col("tokens").isNotNull()).alias("row"), F.sum("tokens").cast("long").alias("n_tokens"),
        F.sum("known").cast("long").alias("n_known"), F.sum("base").alias("base_score"), F.sum("score").alias("score"))
        .select("row.*", F.struct("n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score").alias(out)))
