"""Bottom-k fingerprints: the k smallest hashes of a text's five-word shingles.

A sketch is a sample that two texts draw alike, so the sketches of two texts
tell how much they share.  The sketch of a whole is the k smallest hashes among
the sketches of its parts.  Everything here is made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .histogram_sort import find_splitters, part_of
from .texts import SPACE_PATTERN, SPACES

SHINGLE_WORDS = 5
SIZE = 128
_RANGE = 1 << 32  # hashes are whole numbers below it


def _named(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column) -> Column:
    """Hashes of all five-word shingles; of the whole text if it is shorter, none without a word."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    words = F.transform(F.split(trimmed, SPACE_PATTERN), lambda w: F.xxhash64(w))

    def shingles(hashes):
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(1)))
        return F.transform(
            starts,
            lambda first, i: F.shiftrightunsigned(F.xxhash64(first, *[F.get(hashes, i + j) for j in range(1, SHINGLE_WORDS)]), 32),
        )

    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(_named(words, shingles))


def bottom_k(hashes: Column, k: int = SIZE) -> Column:
    """The ``k`` smallest distinct hashes, ascending."""
    smallest = lambda values: F.slice(F.array_sort(F.array_distinct(values)), 1, k)

    def pick(values):
        # Sorting the few below a limit is enough, unless repeats leave too few of them.
        limit = F.lit(float(3 * k * _RANGE)) / F.greatest(F.size(values), F.lit(1))
        return _named(
            smallest(F.filter(values, lambda h: h < limit)),
            lambda few: F.when((F.size(few) == k) | (limit >= _RANGE), few).otherwise(smallest(values)),
        )

    return _named(hashes, pick)


def merge(a: str | Column, b: str | Column, k: int = SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def resemblance(a: str, b: str, k: int = SIZE) -> Column:
    """Estimated share of distinct shingles that two texts have in common; 1 if neither has any."""
    both = merge(a, b, k)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(sketch: str, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    full = (k - 1) * F.lit(float(_RANGE)) / (F.array_max(sketch) + 1)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise(full)


def containment(a: str, b: str, k: int = SIZE) -> Column:
    """Estimated share of the first text's distinct shingles that the second has too; 1 if it has none."""
    alike = resemblance(a, b, k)
    union = distinct_shingles(a, k) + distinct_shingles(b, k)
    shared = alike * union / (1 + alike)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / distinct_shingles(a, k), F.lit(1.0)))


def fingerprint_text(sketch: str) -> Column:
    """Eight lower-case hex digits for each hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 8, "0")), ""))


def with_edited_neighbour(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", blocks: int | None = None) -> DataFrame:
    """Sketches of each text, of the next document's, and of an edited copy.

    The edited copy ends in the beginning of the next document by ascending id
    (the first follows the last): so many code points as a quarter of the text,
    or all if it has fewer.  Ids are whole numbers.  Texts move once, into
    blocks of neighbouring ids; the first document of a block also goes to the
    block before, as the neighbour of its last.  Null texts count as empty.
    """
    spark = documents.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = documents.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    ids = own.select(F.col("_id").cast("long").alias("_id"))
    splitters = sorted(set(find_splitters(ids, "_id", None, blocks, 0.05)))
    block = part_of(F.col("_id"), splitters)
    firsts = sorted((r["block"], r["first"]) for r in ids.groupBy(block.alias("block")).agg(F.min("_id").alias("first")).collect())
    before = [0] * (len(splitters) + 1)
    for (_, _), (earlier, _), (later, _) in zip(firsts, firsts[-1:] + firsts[:-1], firsts):
        before[later] = earlier
    place = lambda number, copied, last: F.struct(number.alias("block"), F.lit(copied).alias("copied"), last.alias("last"))
    at_start = F.col("_id").isin([first for _, first in firsts])
    here = place(block, False, F.lit(False))
    ahead = place(F.get(F.array(*map(F.lit, before)), block), True, F.lit(True))
    placed = own.withColumn("_at", F.explode(F.when(at_start, F.array(here, ahead)).otherwise(F.array(here))))
    placed = placed.select("_id", "_text", "_at.*").repartition(len(splitters) + 1, "block")
    following = Window.partitionBy("block").orderBy("last", "_id")
    paired = (
        placed.withColumn("sketch", bottom_k(shingle_hashes(F.col("_text"))))
        .withColumns({"_next": F.lead("_text").over(following), "next_sketch": F.lead("sketch").over(following)})
        .where(~F.col("copied"))
        .withColumn("n_chars", F.length("_text").cast("long"))
    )
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    kept = F.substring(F.col("_text"), F.lit(1), F.col("n_chars").cast("int") - quarter)
    edited = paired.withColumn("edited", F.concat(kept, F.substring(F.col("_next"), F.lit(1), quarter)))
    return edited.withColumn("edited_sketch", bottom_k(shingle_hashes(F.col("edited")))).select(
        F.col("_id").alias(doc_id), "n_chars", "edited", "sketch", "edited_sketch", "next_sketch"
    )
