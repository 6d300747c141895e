"""SimHash fingerprints of texts, and finding those within a Hamming radius."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.positions import number_rows
from ..session import stage

BITS = 64
HALF = 32
# Picks the bits i and i + 32 of a number shifted by i, so that one sum counts both.
TWO_BITS = (1 << HALF) + 1
LONGEST = 16  # characters of a term that add to its weight


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One 64-bit ``fingerprint`` for each row's ``text``, by its ``keys``.

    Terms are words between ASCII white space.  A term weighs its length
    squared (up to 16 characters), as long words say more about a text than the
    short ones that every text has.  Each occurrence votes with its weight on the
    64 bits of its hash, and a bit is set if more than half of the weight is for
    it.  Texts without words have fingerprint 0.

    Two bits share a sum, which holds for 16 million words a text.
    """
    terms = texts.select(*keys, F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("term"))
    length = F.least(F.char_length("term"), F.lit(LONGEST)).cast("long")
    votes = terms.select(*keys, F.xxhash64("term").alias("h"), (length * length).alias("w"))
    sums = votes.groupBy(*keys).agg(F.sum("w").alias("all"), *[
        F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(TWO_BITS)) * F.col("w")).alias(f"s{i}") for i in range(HALF)])

    def bit(i: int) -> Column:
        both = F.col(f"s{i % HALF}")
        votes_for = F.shiftrightunsigned(both, HALF) if i >= HALF else both.bitwiseAND(F.lit((1 << HALF) - 1))
        return F.when(2 * votes_for > F.col("all"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))

    return sums.select(*keys, reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def find_near(queries: DataFrame, index: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (query, fingerprint, distance) of distinct fingerprints within ``radius`` bits.

    The 64 bits are cut into ``blocks``.  Two fingerprints that differ in
    ``radius`` bits agree in at least ``blocks - radius`` blocks, so there is one
    table for each choice of so many blocks, keyed by their bits; a near
    fingerprint is found in at least one of them.  Equal fingerprints are one
    row on either side, however many texts have them.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
                 for chosen in combinations(range(blocks), blocks - radius)]
        signed = [mask - (1 << BITS) if mask >> BITS - 1 else mask for mask in masks]
        return (rows.select(F.col("fingerprint").alias(name)).where("fingerprint is not null").distinct()
                .select(name, F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(mask)) for mask in signed])).alias("table", "bits")))

    return (tables(queries, "query").join(tables(index, "fingerprint"), ["table", "bits"])
            .select("query", "fingerprint", distance(F.col("query"), F.col("fingerprint")).alias("distance"))
            .where(F.col("distance") <= radius).distinct())


def count_near(prints: DataFrame, is_query: Column, radius: int = 3) -> DataFrame:
    """Append ``n_near``, how many rows have a fingerprint within ``radius`` bits of the row's own.

    ``fingerprint`` holds 16 hex digits.  Rows for which ``is_query`` holds are
    looked up among all rows, and count themselves; ``n_near`` is NULL for the others.
    """
    is_query = F.coalesce(is_query, F.lit(False))
    number = F.conv("fingerprint", 16, -10).cast("long")
    index = prints.groupBy(number.alias("fingerprint")).agg(F.count("*").alias("copies"))
    queries = prints.where(is_query).withColumn("query", number)
    near = (find_near(queries.select(F.col("query").alias("fingerprint")), index, radius)
            .join(index, "fingerprint").groupBy("query").agg(F.sum("copies").alias("n_near")))
    return (queries.join(near, "query").select(*prints.columns, "n_near")
            .union(prints.where(~is_query).withColumn("n_near", F.lit(None).cast("long"))))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, and an edit that ends like the next document begins.

    The next document has the next smaller doc_id, after the smallest the
    largest.  The edit replaces the last third of the text's characters by the
    first as many of the next text, or by all it has.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, and the share of equal bits
    with the edit (near_edited) and with the next document (near_next).

    NULL texts are empty.  Rows with the same doc_id follow each other in a
    fixed order, equal rows have the same next document, and a NULL doc_id comes
    last.  A single document is its own next one.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("low"),
                             F.xxhash64(F.lit(1), text, "doc_id").alias("high"))
    key = ["low", "high"]
    order = stage(number_rows(keyed.groupBy("doc_id", *key, F.char_length("text").cast("long").alias("n_chars"))
                              .agg(F.count("*").cast("int").alias("copies")),
                              [F.desc("doc_id"), *key], "position", "n"))
    follower = order.select((F.col("position") - 1).alias("before"), F.col("low").alias("next_low"), F.col("high").alias("next_high"))
    pairs = stage(order.withColumn("before", F.col("position") % F.col("n")).join(follower, "before")
                  .withColumn("third", F.floor(F.col("n_chars") / 3).cast("int")).drop("before", "position", "n"))
    # Both joins take the same columns of the texts by the same keys, so the texts are shuffled once.
    texts = keyed.select(*key, "text")
    heads = texts.join(pairs.select(F.col("next_low").alias("low"), F.col("next_high").alias("high"), F.col("low").alias("to_low"),
                                    F.col("high").alias("to_high"), "third"), key).select(
        F.col("to_low").alias("low"), F.col("to_high").alias("high"), "third", F.substring("text", F.lit(1), F.col("third")).alias("head"))
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - F.col("third")), "head")
    both = (texts.join(heads, key).select(*key, "text", edited.alias("edited"))
            .select(*key, F.sha2("edited", 256).alias("edited_sha256"),
                    F.inline(F.array(F.struct(F.lit(False).alias("is_edit"), F.col("text").alias("text")),
                                     F.struct(F.lit(True).alias("is_edit"), F.col("edited").alias("text"))))))
    prints = stage(fingerprints(both, [*key, "edited_sha256", "is_edit"]).groupBy(*key, "edited_sha256").agg(
        F.max(F.when(~F.col("is_edit"), F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("is_edit"), F.col("fingerprint"))).alias("edit")))
    following = (pairs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
                 .join(prints.select(F.col("low").alias("next_low"), F.col("high").alias("next_high"), F.col("own").alias("next")),
                       ["next_low", "next_high"]).select("doc_id", "n_chars", *key, "next"))
    likeness = lambda other: 1 - distance(F.col("own"), F.col(other)) / BITS
    return prints.join(following, key).select(
        "doc_id", "n_chars", "edited_sha256", F.lpad(F.lower(F.hex("own")), 16, "0").alias("fingerprint"),
        F.lpad(F.lower(F.hex("edit")), 16, "0").alias("edited_fingerprint"),
        likeness("edit").alias("near_edited"), likeness("next").alias("near_next"))
