"""Quality rules: plain limits, and robust outliers among texts of the same language and source.

Each text becomes a vector of transformed statistics. For every (language, source) the minimum covariance determinant
estimate gives centre and shape of the three quarters of its texts that lie closest together, so junk cannot bend
them; the smaller a group, the more it leans on the estimate of all texts. Texts too far from the centre by Mahalanobis
distance are rejected.

The concentration steps run over the small table of statistics: an approximate quantile of the distances per group,
then sums over the rows within it. Estimates are small tables, one row per group; the driver sees that of all texts only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tribuna.llm.store import free_name, stored
from tribuna.llm.words import EXACT, lines_of, shingles_of, small_batches, span_hashes, text_bytes, words_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("word_length", "symbols", "capitals", "digits", "repeats")
# Least standard deviation of each feature: differences below it are never odd.
LEAST_SPREAD = (0.05, 0.25, 0.02, 0.05, 0.08)
# Words of ordinary text that every text is mixed with, so that short ones are not odd by chance alone.
PRIOR_WORDS = 60
CHI2_MEDIAN_5 = 4.3515
KEPT_SHARE = 0.75


def _count_per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _seen_before(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each (row, key) occurs earlier, and whether it occurs twice or more at all."""
    both = key ^ ((row.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    earlier, twice = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return earlier, twice


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts and features of each text; a null counts as an empty text."""
    rows = len(column)
    data, offsets = text_bytes(column)
    words = words_of(column, EXACT)
    bounds = words.bounds(rows)
    n_words = np.diff(bounds)

    inside = (data & 0xC0) != 0x80
    inside &= ~((data == 32) | ((data >= 9) & (data <= 13)))
    chars = _count_per_row(inside, offsets)
    symbols = _count_per_row(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)), offsets)
    capitals = _count_per_row((data >= 65) & (data <= 90), offsets)
    digits = _count_per_row((data >= 48) & (data <= 57), offsets)

    _, start, end, line_row, _ = lines_of(column)
    again, _ = _seen_before(line_row, span_hashes(data, start, end, EXACT))
    dup_lines = np.bincount(line_row[again], minlength=rows)

    covered = np.zeros(len(words.key) + 1, np.int64)
    long_enough = n_words >= 5
    row, key = shingles_of(words, rows, 5)
    keep = long_enough[row]
    row, key = row[keep], key[keep]
    first = np.cumsum(np.where(long_enough, n_words - 4, 0)) - np.where(long_enough, n_words - 4, 0)
    at = bounds[row] + np.arange(len(row)) - first[row]
    _, twice = _seen_before(row, key)
    np.add.at(covered, at[twice], 1)
    np.add.at(covered, at[twice] + 5, -1)
    repeats = _count_per_row(np.cumsum(covered[:-1]) > 0, bounds)

    letters = np.maximum(chars, 1) + 6 * PRIOR_WORDS
    features = np.stack([
        np.log((chars + 6.0 * PRIOR_WORDS) / (n_words + PRIOR_WORDS)),
        np.log1p(100.0 * symbols / (n_words + PRIOR_WORDS)),
        np.sqrt((capitals + 0.015 * 6 * PRIOR_WORDS) / letters), np.sqrt(digits / letters),
        np.sqrt(repeats / (n_words + PRIOR_WORDS))], 1)
    return {"n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
            "n_repeat_words": repeats, "features": features}


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Add a struct of `COUNTS` (long) and `FEATURES` (double) of the whole text to every row."""
    kind = f"struct<{','.join(f'{c}:bigint' for c in COUNTS)},{','.join(f'{c}:double' for c in FEATURES)}>"

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            found = measure(batch.column(text))
            fields = [pa.array(found[c].astype(np.int64)) for c in COUNTS]
            fields += [pa.array(np.ascontiguousarray(c)) for c in found["features"].T]
            struct = pa.StructArray.from_arrays(fields, [*COUNTS, *FEATURES])
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*batch.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(added, f"{fields}, `{name}` {kind}")


def _distance(centre: str, shape: str) -> Column:
    """Squared Mahalanobis distance, from the centre and the inverse root of the covariance, row by row."""
    p = len(FEATURES)
    off = [F.col(f) - F.col(centre)[i] for i, f in enumerate(FEATURES)]
    total = F.lit(0.0)
    for i in range(p):
        part = sum((F.col(shape)[i * p + j] * off[j] for j in range(i + 1)), F.lit(0.0))
        total = total + part * part
    return total


def _fitted(estimates: DataFrame, prior_rows: int) -> DataFrame:
    """`group`, `n`, `centre` and `shape` from each group's n, centre and covariance, blended with those of all rows.

    All rows together count as much as `prior_rows` rows of the group, so the fewer rows it has, the closer it stays to them.
    """
    whole = estimates.where("group = 'all'").select("centre", "covariance").first()
    floor, p = np.diag(np.square(LEAST_SPREAD)), len(FEATURES)
    centre_all, cov_all = (np.array(x) for x in whole) if whole else (np.zeros(p), np.zeros(p * p))

    def blended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres, shapes = [], []
            for n, centre, cov in zip(*(batch.column(c).to_pylist() for c in ("n", "centre", "covariance"))):
                own = n / (n + prior_rows)
                centres.append(own * np.array(centre) + (1 - own) * centre_all)
                both = (own * np.array(cov) + (1 - own) * cov_all).reshape(p, p)
                shapes.append(np.linalg.inv(np.linalg.cholesky(both + floor)).ravel())
            numbers = pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("n"), pa.array(centres, numbers), pa.array(shapes, numbers)],
                                             ["group", "n", "centre", "shape"])

    # A stored table has a known size, so later joins send it to the rows where it is small and move no rows for it.
    return stored(estimates.mapInArrow(blended, "group string, n long, centre array<double>, shape array<double>"), "quality-shapes")


def fit_groups(statistics: DataFrame, groups: Sequence[str], steps: int = 3, prior_rows: int = 50) -> DataFrame:
    """Centre, shape and scale of each group of rows, and of all rows together (the group `all`).

    Every group has an estimate of its own, however small; each is blended with that of all rows, which counts as much as
    `prior_rows` rows. Groups are named by the JSON text of their columns.
    """
    p = len(FEATURES)
    keys = F.to_json(F.struct(*[F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"g{i}") for i, g in enumerate(groups)]))
    rows = stored(statistics.select(F.explode(F.array(F.lit("all"), keys)).alias("group"), *FEATURES), "quality-statistics")

    middle = stored(rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.percentile_approx(f, 0.5, 1000) for f in FEATURES]).alias("centre")),
                    "quality-middles")
    off = [F.abs(F.col(f) - F.col("centre")[i]) for i, f in enumerate(FEATURES)]
    spread = rows.join(middle, "group").groupBy("group").agg(
        F.first("n").alias("n"), F.first("centre").alias("centre"), *[F.percentile_approx(x, 0.5, 1000).alias(f"s{i}") for i, x in enumerate(off)])
    fits = _fitted(spread.select("group", "n", "centre", F.array(*[
        F.pow(1.4826 * F.col(f"s{i}"), 2) if i == j else F.lit(0.0) for i in range(p) for j in range(p)]).alias("covariance")), prior_rows)
    off = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    for _ in range(steps):
        near = rows.join(fits.drop("n"), "group").withColumn("d2", _distance("centre", "shape"))
        limits = stored(near.groupBy("group").agg(F.percentile_approx("d2", KEPT_SHARE, 1000).alias("limit")), "quality-limits")
        sums = near.join(limits, "group").where("d2 <= limit").groupBy("group").agg(
            F.count(F.lit(1)).alias("n"), F.first("centre").alias("old"), *[F.avg(off[i]).alias(f"s{i}") for i in range(p)],
            *[F.avg(off[i] * off[j]).alias(f"s{i}_{j}") for i in range(p) for j in range(i + 1)])
        fits = _fitted(sums.select("group", "n", F.array(*[F.col("old")[i] + F.col(f"s{i}") for i in range(p)]).alias("centre"), F.array(*[
            F.col(f"s{max(i, j)}_{min(i, j)}") - F.col(f"s{i}") * F.col(f"s{j}") for i in range(p) for j in range(p)]).alias("covariance")), prior_rows)
    scales = stored(rows.join(fits, "group").groupBy("group").agg(
        F.first("n").alias("n"), F.first("centre").alias("centre"), F.first("shape").alias("shape"),
        F.greatest(F.lit(1.0), F.percentile_approx(_distance("centre", "shape"), 0.5, 1000) / CHI2_MEDIAN_5).alias("own")), "quality-scales")
    whole = scales.where("group = 'all'").select("own").first()
    own = F.col("n") / (F.col("n") + prior_rows)
    return scales.select("group", "centre", "shape", (own * F.col("own") + (1 - own) * (whole[0] if whole else 1.0)).alias("scale"))


def judge_quality(docs: DataFrame, statistics: DataFrame, groups: Sequence[str] = ("lang", "source"),
                  most: float = 8.0, column: str = "statistics") -> DataFrame:
    """Add `quality` to every row that `with_statistics` measured: base_failed, distance and kept.

    `statistics` is the table to learn from, with `groups` and the features as columns; `most` the largest distance
    kept, in standard deviations. A text fails the base rules with fewer than 10 words, or with over a fifth of them in
    five-word runs that recur. Null or empty texts fail; a null language or source is a group of its own; an empty
    table gives an empty result. If `docs` has a column `quality`, the new one gets underscores.
    """
    fits = fit_groups(statistics, groups)
    whole = fits.where("group = 'all'").select(*[F.col(c).alias(f"a_{c}") for c in ("centre", "shape", "scale")]).first()
    own = F.to_json(F.struct(*[F.coalesce(F.col(f"row.{g}").cast("string"), F.lit("")).alias(f"g{i}")
                               for i, g in enumerate(groups)]))
    rows = docs.select(F.struct(*docs.columns).alias("row"), *[F.col(f"{column}.{f}").alias(f) for f in FEATURES])
    rows = rows.withColumn("own", own).join(fits, F.col("own") == F.col("group"), "left")
    if whole:
        fallback = {"centre": whole[0], "shape": whole[1], "scale": whole[2]}
        rows = rows.withColumns({c: F.coalesce(c, F.lit(v)) for c, v in fallback.items()})
    distance = F.sqrt(_distance("centre", "shape") / F.col("scale"))
    n, repeats = F.col(f"row.{column}.n_words"), F.col(f"row.{column}.n_repeat_words")
    failed = (n < 10) | (100 * repeats > 20 * n)
    return rows.select("row.*", F.struct(failed.alias("base_failed"), distance.alias("distance"),
                                         (~failed & (distance <= most)).alias("kept")).alias(free_name(docs, "quality")))
