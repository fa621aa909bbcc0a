"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Items and documents are normalized to templates that replace these values with typed placeholders.
Sliding windows over the templates are joined on their hashes, and windows that match at the same
offset form an alignment. A rewritten item substitutes each value consistently, so a window counts
only if none of its substitutions conflicts with the rest of the alignment. The implementation uses
only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.llm import tables
from viewtide.llm.expressions import index_range, matches
from viewtide.llm.findings import document_key, join_materialized, with_findings
from viewtide.storage.scratch import Materialized

# Matches a number with its separators, one Han character, or a run of other letters.
_TOKEN = r"[a-zA-Z\p{L}\p{M}&&[^一-鿿]]++|[0-9]++(?:[.,][0-9]++)*+|[一-鿿]"
_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"

# English numerals.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion""".split()
)
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """mm cm km meter meters metre metres kilometer kilometers inch inches foot feet ft yard
    yards mile miles mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton
    tons ml liter liters litre litres cup cups gallon gallons second seconds minute minutes hour
    hours day days week weeks month months year years mph kph cent cents dollar dollars euro euros
    yen percent degree degrees""".split()
# Words that are capitalized because they start a sentence or question, and are not names.
SENTENCE_STARTERS = """a after all an and are as at before but by calculate can compute did do does each every
    find for from given he her his how if in is it its let of on she so solve suppose that the their
    then there these they this to was we what when where which who why with you""".split()


@dataclass(frozen=True)
class OverlapThresholds:
    """Minimum overlap with a benchmark item for a document to count as contaminated.

    Consistent windows of ``window`` tokens must cover ``min_tokens`` tokens of the item, or
    ``min_share`` of a shorter item. Items shorter than a window must match in full, and those below
    ``min_item_tokens`` are ignored as common phrases. A template window with fewer than
    ``min_literals`` non-placeholder words, such as a row of numbers, must also match on its values.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_item_tokens: int = 5
    min_literals: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window:
            raise ValueError("min_item_tokens must lie between 1 and the window")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return one row per occurrence of any of ``items`` (``item_id``, ``text``) in a document.

    The columns are ``doc``, ``item_id``, ``first_token`` (where the match starts in the document),
    ``matched_tokens`` and a ``reparameterized`` flag. Case, punctuation and spacing are ignored.
    """
    item_key = F.struct("item_id", F.xxhash64("text").alias("version")).alias("item")
    templates = _build_templates(items.select("item_id", "text").distinct(), item_key)
    length = F.size("words")
    width = F.when(length < thresholds.window, thresholds.min_item_tokens).otherwise(
        thresholds.window
    )
    num_literals = F.size(F.filter("kinds", F.isnull))
    item_index = Materialized(
        _windows(templates, [thresholds.min_item_tokens, thresholds.window])
        .filter(F.col("width") == width)
        .withColumn("length", length)
        .select(
            "key",
            "item",
            "at",
            "width",
            "literal",
            "length",
            *_slice_window("words", "kinds"),
        )
        .filter(F.col("literal") | (num_literals >= thresholds.min_literals))
        .drop("literal")
        .distinct()
        .withColumnsRenamed({"at": "item_at", "words": "item_words"}),
        widths=F.collect_set("width"),
        entries=F.sum(F.octet_length(F.concat_ws("", "item_words")) / 16),
    )
    widths = sorted(item_index.totals["widths"]) or [thresholds.window]
    doc_windows = _windows(_build_templates(docs, document_key()), widths)
    window_matches = join_materialized(
        doc_windows.select("key", "doc", "at", *_slice_window("words")),
        item_index,
        "key",
    )
    return _consistent_alignments(window_matches.drop("key").distinct(), thresholds)


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matched ``item_ids`` for each row.

    ``matched_tokens`` is the length of the longest match, and ``reparameterized`` is true if any
    match changes the item's values. Null and empty texts never match on either side. An item with
    a null id sets the flag but is omitted from ``item_ids``, and duplicate items count once.
    """
    return with_findings(docs, _leaks_by_document(docs, items, thresholds)).select(
        "row.doc_id",
        F.col("matched_tokens").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("matched_tokens", F.lit(0)).alias("matched_tokens"),
        F.coalesce("reparameterized", F.lit(False)).alias("reparameterized"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` does not flag, unchanged."""
    annotated = with_findings(docs, _leaks_by_document(docs, items, thresholds))
    return annotated.filter(F.col("matched_tokens").isNull()).select("row.*")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    return flag_contaminated(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )


def _leaks_by_document(
    docs: DataFrame, items: DataFrame, thresholds: OverlapThresholds
) -> Materialized:
    leaks = find_leaks(docs, items, thresholds).groupBy("doc")
    summary = leaks.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("matched_tokens").alias("matched_tokens"),
        F.max("reparameterized").alias("reparameterized"),
    )
    return Materialized(summary, entries=F.sum(F.size("item_ids")))


def _placeholder_type(token: Column, word: Column) -> Column:
    """Return a token's placeholder type, or null if it has none. ``word`` is its lowercase form."""
    is_mixed_case = (token != word) & (token != F.upper(token))
    return (
        F.when((word < "a") | word.isin(NUMBER_WORDS), _NUMBER)
        .when(word.isin(UNITS), _UNIT)
        .when(is_mixed_case & ~word.isin(SENTENCE_STARTERS), _NAME)
    )


def _build_templates(df: DataFrame, key: Column) -> DataFrame:
    """Tokenize each text into lowercase ``words`` and their placeholder types, ``kinds``."""
    tokenized = df.select(key, matches("text", _TOKEN).alias("tokens"))
    lowercased = tokenized.withColumn(
        "words", F.transform("tokens", lambda token: F.lower(token))
    )
    return lowercased.withColumn(
        "kinds", F.zip_with("tokens", "words", _placeholder_type)
    ).drop("tokens")


def _windows(templates: DataFrame, widths: list[int]) -> DataFrame:
    """Compute a hash ``key`` for each sliding window of ``width`` tokens from position ``at``.

    Names are detected by case, so an all-caps copy of an item produces a different template. Each
    text is therefore also hashed in ``literal`` form, without placeholders.
    """
    template_hashes = F.zip_with(
        "kinds", "words", lambda kind, word: F.xxhash64(F.coalesce(kind, word))
    )
    literal_hashes = F.transform("words", lambda word: F.xxhash64(word))
    forms = F.posexplode(F.array(template_hashes, literal_hashes)).alias(
        "form", "hashes"
    )
    key = F.lit(None)
    for width in widths:
        token_hashes = (
            F.col("hashes")[F.col("at") + offset] for offset in range(width)
        )
        key = F.when(F.col("width") == width, F.xxhash64(*token_hashes)).otherwise(key)
    return (
        templates.select("*", forms)
        .withColumn("width", F.explode(F.lit(sorted(set(widths)))))
        .withColumn("at", F.explode(index_range(F.size("hashes") - F.col("width") + 1)))
        .withColumns({"key": F.coalesce(key, F.lit(0)), "literal": F.col("form") == 1})
    )


def _slice_window(*array_cols: str) -> list[Column]:
    return [
        F.slice(name, F.col("at") + 1, F.col("width")).alias(name)
        for name in array_cols
    ]


def _consistent_alignments(
    window_matches: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    alignment_cols = ["doc", "item", "length", "offset"]
    token_pairs = F.posexplode(F.arrays_zip("kinds", "item_words", "words")).alias(
        "step", "pair"
    )
    item_word = F.col("pair.item_words")
    doc_word = F.col("pair.words")

    def has_multiple_values(value: Column, group_key: Column) -> Column:
        window_spec = Window.partitionBy(*alignment_cols, "pair.kinds", group_key)
        return F.min(value).over(window_spec) != F.max(value).over(window_spec)

    # Distinct numbers may map to the same value, but distinct names must stay distinct.
    has_name_collision = (F.col("pair.kinds") == _NAME) & has_multiple_values(
        item_word, doc_word
    )
    has_conflict = (
        (item_word != doc_word)
        & (has_multiple_values(doc_word, item_word) | has_name_collision)
    ).eqNullSafe(True)
    required_share = F.when(F.col("length") < thresholds.window, 1.0).otherwise(
        thresholds.min_share
    )
    required_tokens = F.least(
        F.lit(thresholds.min_tokens), required_share * F.col("length")
    )
    return (
        window_matches.repartition("doc", "item")
        .select(
            *alignment_cols[:-1],
            (F.col("at") - F.col("item_at")).alias("offset"),
            "at",
            token_pairs,
        )
        .withColumn("conflict", has_conflict)
        .withColumn(
            "conflict",
            F.max("conflict").over(Window.partitionBy(*alignment_cols, "at")),
        )
        .filter(~F.col("conflict"))
        .groupBy(*alignment_cols)
        .agg(
            F.min("at").alias("first_token"),
            F.count_distinct(F.col("at") + F.col("step")).alias("matched_tokens"),
            F.bool_or(item_word != doc_word).alias("reparameterized"),
        )
        .filter(F.col("matched_tokens") >= required_tokens)
        .select(
            "doc", "item.item_id", "first_token", "matched_tokens", "reparameterized"
        )
    )
