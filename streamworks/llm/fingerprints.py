"""Document fingerprints by SimHash over weighted terms, in built-in Spark functions only.

Every pair of neighbouring words is a term that weighs as much as it has
characters, since long terms say more about a text. The bits of the terms'
hashes vote, set bits for and others against, and the signs of the sums are
the fingerprint.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 128
_WORDS = r"[\x20\x09-\x0D]+"
#: Two counters of 32 bits share one long sum.
_PAIR = (1 << 32) | 1


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """``(keys, high, low)``: the 128-bit fingerprint of each text as two longs.

    ``keys`` identify a row. Null texts and texts without words get 0. Terms
    are counted where the text is read; only sums of votes are shuffled. A
    text may have up to two billion characters.
    """
    words = F.filter(F.split(F.coalesce(text_column, F.lit("")), _WORDS), lambda w: w != "")
    hashed = texts.select(*keys, F.transform(words, lambda w: F.struct(
        F.xxhash64(w).alias("hash"), F.length(w).alias("size"))).alias("words"))
    # A text of one word has that word as its term.
    terms = hashed.select(*keys, F.explode_outer(F.when(
        F.size("words") > 1, F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("a"),
                                          F.expr("slice(words, 2, size(words) - 1)").alias("b"))
    ).otherwise(F.arrays_zip(F.col("words").alias("a"), F.col("words").alias("b")))).alias("term")).select(
        *keys, F.coalesce(F.expr("term.a.size + term.b.size"), F.lit(0)).cast("long").alias("weight"),
        F.xxhash64("term.a.hash", "term.b.hash").alias("h0"),
        F.xxhash64("term.b.hash", "term.a.hash", F.lit(1)).alias("h1"))
    sums = [F.expr(f"sum((shiftrightunsigned(h{half}, {i}) & {_PAIR}L) * weight)").alias(f"v{half}_{i}")
            for half in (0, 1) for i in range(32)]
    voted = terms.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)

    def half(which: int) -> Column:
        """Bit i and bit i + 32 of a half are set where their counter exceeds half the total weight."""
        bits = [F.expr(f"CASE WHEN 2 * (v{which}_{i} & 4294967295L) > total THEN {1 << i}L ELSE 0L END | "
                       f"CASE WHEN 2 * shiftrightunsigned(v{which}_{i}, 32) > total "
                       f"THEN shiftleft(1L, {i + 32}) ELSE 0L END") for i in range(32)]
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return voted.select(*keys, half(0).alias("high"), half(1).alias("low"))


def as_text(high: str = "high", low: str = "low") -> Column:
    """A fingerprint as 32 lower-case hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def likeness(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Share of equal bits in two fingerprints given by their column names."""
    differ = F.bit_count(F.col(a[0]).bitwiseXOR(F.col(b[0]))) + F.bit_count(F.col(a[1]).bitwiseXOR(F.col(b[1])))
    return 1 - differ / BITS


def block_tables(radius: int, blocks: int) -> list[tuple[int, ...]]:
    """The sets of blocks that key one table each: if ``radius`` blocks differ, one set is untouched."""
    if not 0 <= radius < blocks:
        raise ValueError("radius must be smaller than the number of blocks")
    return list(combinations(range(blocks), blocks - radius))


def near_fingerprints(prints: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """All pairs of distinct fingerprints within ``radius`` bits: ``(high, low, other_high, other_low)``.

    ``prints`` has ``(high, low)``, repeats allowed. Blocks that stay equal are
    moved to the front of a permuted table's key; pairs that meet in several
    tables come out once.
    """
    width = BITS // blocks
    per_half = 64 // width

    def block(i: int) -> Column:
        word = F.col("high" if i < per_half else "low")
        return F.shiftrightunsigned(word, width * (i % per_half)).bitwiseAND(F.lit((1 << width) - 1))

    tables = block_tables(radius, blocks)
    keys = F.explode(F.array(*[F.xxhash64(F.lit(n), *map(block, chosen)) for n, chosen in enumerate(tables)]))
    table = prints.select("high", "low").distinct().select(keys.alias("key"), "high", "low")
    other = table.select("key", F.col("high").alias("other_high"), F.col("low").alias("other_low"))
    close = F.expr(f"bit_count(high ^ other_high) + bit_count(low ^ other_low) <= {int(radius)} "
                   "AND (high < other_high OR high = other_high AND low < other_low)")
    return table.join(other, "key").where(close).drop("key").distinct()


def with_following(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranges: int = 0) -> DataFrame:
    """Each document beside the one with the next smaller id, the smallest beside the largest.

    Returns ``(range, id, text, next_id, next_text)`` with null texts as empty;
    ``next_text`` is cut to the length of ``text`` at most. Ids are cut into
    ranges at their quantiles, and rows stay partitioned by ``range``, so a
    grouping that includes it moves no text again. One row per range links it to the next.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    # Several ranges for each task even out what hashing puts together.
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_column, [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0]
    borders = F.array(*[F.lit(c) for c in sorted(set(cuts or [0]))])
    ranged = rows.withColumn("range", F.size(F.filter(borders, lambda b: b < F.col("id"))))
    tops = ranged.groupBy("range").agg(F.max_by(F.struct("id", "text"), "id").alias("top"),
                                       F.min_by(F.length("text"), "id").alias("room"))
    # One row per range: the largest document of the range below, and for the lowest range the largest of all.
    below = Window.orderBy("range")
    bridges = tops.select("range", "room", F.coalesce(
        F.lag("top").over(below),
        F.last("top").over(below.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("top")).select(
        "range", F.struct("top.id", F.expr("left(top.text, room)").alias("text")).alias("bridge"))
    falling = Window.partitionBy("range").orderBy(F.desc("id"))
    followed = ranged.withColumn("next", F.lead(F.struct("id", "text")).over(falling)).join(bridges, "range")
    following = F.coalesce("next", "bridge")
    return followed.select("range", "id", "text", following["id"].alias("next_id"),
                           F.left(following["text"], F.length("text")).alias("next_text"))
