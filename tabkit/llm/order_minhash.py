"""Order MinHash fingerprints, sensitive to edit distance, from DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.store import Scratch
from tabkit.operators.rows import global_row_number
from tabkit.sources.tables import read_table

BIN_BITS = 6  # 64 tuples a fingerprint
TUPLE_BITS = 24  # of a tuple's hash, behind its bin
PLACE_BITS = 30  # a text holds fewer than 2^30 words
HASH_BITS = 63 - PLACE_BITS
#: At each character: the eight from here on, if none is white space, or the whole of a shorter word.
SYMBOLS = r"(?=(\S{8}|(?<!\S)\S{1,7}(?!\S)))\S"


def _placed(hashed: Column, place: Column) -> Column:
    """One sortable number of a hash's first bits and a place in the text."""
    return F.shiftleft(F.shiftrightunsigned(hashed, 64 - HASH_BITS), PLACE_BITS).bitwiseOR(place.cast("long"))


def _hash(placed: Column) -> Column:
    return F.shiftright(placed, PLACE_BITS)


def _place(placed: Column) -> Column:
    return placed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _bin(placed: Column) -> Column:
    return F.shiftright(placed, 63 - BIN_BITS)


def with_order_minhash(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with column ``name``: the order MinHash of column ``text``, an array of at most 64 numbers.

    The symbols are pairs of neighbouring words, the ends of the text counting
    as words.  A word of more than eight characters is read as all its runs of
    eight, so an edit changes only the runs it touches, also in texts without
    white space.  Repeated pairs are numbered, so each occurrence has a hash of
    its own, whose first bits deal it to one of 64 bins.  Each bin keeps its
    two smallest, puts them back into text order and hashes the two together.

    Each step sorts or maps one text's array; no row leaves its task.  A
    missing text counts as empty.
    """
    kept = docs.columns
    column = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("_w", F.regexp_extract_all(column, F.lit(SYMBOLS), F.lit(1)))
    # _w, _t and the others are columns of their own, used twice or more, so each is computed once
    ends = F.concat(F.col("_w"), F.array(F.lit("\n")))
    pairs = F.transform(ends, lambda w, i: _placed(F.xxhash64(w, F.when(i > 0, F.get("_w", i - 1))), i))
    out = out.withColumn("_t", F.sort_array(pairs))
    new = F.filter(
        F.sequence(F.lit(0), F.size("_t") - 1),
        lambda i: (i == 0) | (_hash(F.get("_t", i - 1)) != _hash(F.get("_t", i))),
    )
    out = out.withColumn("_r", new)

    def numbered(start: Column, run: Column) -> Column:
        last = F.coalesce(F.get("_r", run + 1), F.size("_t")) - 1
        return F.transform(
            F.sequence(start, last),
            lambda i: _placed(F.xxhash64(_hash(F.get("_t", i)), i - start), F.coalesce(_place(F.get("_t", i)), F.lit(0))),
        )

    out = out.withColumn("_o", F.sort_array(F.flatten(F.transform("_r", numbered))))
    least = F.filter("_o", lambda x, i: (i < 2) | (_bin(F.get("_o", i - 2)) != _bin(x)))
    out = out.withColumn("_m", least)

    def tupled(x: Column, i: Column) -> Column:
        following = F.get("_m", i + 1)
        paired = F.coalesce(_bin(following) == _bin(x), F.lit(False))
        both = F.when(~paired, F.xxhash64(_hash(x))).when(
            _place(x) < _place(following), F.xxhash64(_hash(x), _hash(following))
        ).otherwise(F.xxhash64(_hash(following), _hash(x)))
        starts = (i == 0) | (_bin(F.get("_m", i - 1)) != _bin(x))
        return F.when(starts, F.shiftleft(_bin(x), TUPLE_BITS).bitwiseOR(F.shiftrightunsigned(both, 64 - TUPLE_BITS)).cast("int"))

    sketch = F.array_compact(F.transform("_m", tupled))
    empty = F.trim(column) == ""
    return out.withColumn(name, F.when(empty, F.array().cast("array<int>")).otherwise(sketch)).select(*kept, name)


def likeness(a: str, b: str) -> Column:
    """Share of equal tuples among the bins that either fingerprint fills; 1 for two empty ones."""
    bins = lambda c: F.transform(c, lambda x: F.shiftright(x, TUPLE_BITS))
    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def fingerprint_text(sketch: str) -> Column:
    """The fingerprint as text: eight hexadecimal digits a tuple."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def edit_study(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs`` (``doc_id``, ``text``) before and after an edit, and how alike they are.

    The edit replaces the last third of a text by as many characters from the
    start of the next document, in descending doc_id; the first follows the last.
    Likeness to the edited text shows what a fingerprint notices of an edit;
    likeness to the next document is the base line.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next`` and ``next_id``.  A missing text
    counts as empty.  Documents of the same id follow each other in a fixed
    order, missing ids last; rows that repeat id and text are each returned,
    with the same result.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "order-minhash")
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), text.alias("text"))
    keys = base.select("doc_id", "row", F.length("text").alias("n_chars")).distinct()
    numbered = scratch.keep(global_row_number(keys, ["doc_id", "row"], "number"), "numbered")
    last = numbered.count()
    following = numbered.select(F.col("row").alias("next_row"), F.col("number").alias("next_number"))
    next_number = F.when(F.col("number") == 1, F.lit(last)).otherwise(F.col("number") - 1)
    order = scratch.keep(
        numbered.withColumn("next_number", next_number)
        .join(following, "next_number")
        .select("row", "next_row", F.floor(F.col("n_chars") / 3).cast("int").alias("cut")),
        "order",
    )
    # both joins read the same columns of the texts, so that these are shuffled once
    wanted = order.select(F.col("row").alias("for_row"), F.col("next_row").alias("row"), "cut")
    pieces = (
        base.join(wanted, "row")
        .select(F.col("for_row").alias("row"), "cut", F.col("row").alias("next_row"), F.col("doc_id").alias("next_id"), F.col("text").substr(F.lit(1), F.col("cut")).alias("piece"))
        .dropDuplicates(["row"])
    )
    kept = F.length("text") - F.col("cut")
    edited = base.join(pieces, "row").withColumn("edited", F.concat(F.col("text").substr(F.lit(1), kept), "piece"))
    printed = with_order_minhash(with_order_minhash(edited, "text", "sketch"), "edited", "edited_sketch")
    stored = scratch.keep(
        printed.select(
            "doc_id", "row", "next_row", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "sketch", "edited_sketch"
        ),
        "printed",
    )
    after = stored.select(F.col("row").alias("next_row"), F.col("sketch").alias("next_sketch")).dropDuplicates(["next_row"])
    return stored.join(after, "next_row").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text("sketch").alias("fingerprint"),
        fingerprint_text("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"), likeness("sketch", "next_sketch").alias("near_next"), "next_id",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order MinHash fingerprints of every document, tried on an edit of each."""
    return edit_study(read_table(spark, folder, "documents"))
