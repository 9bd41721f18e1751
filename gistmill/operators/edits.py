"""Change data capture (CDC) for the article data set, based on a feed of page edits.

Edits are applied in ``(edited_at, edit_id)`` order. Out-of-order and duplicate deliveries do not affect
the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.strings import sha256_digest, null_to_empty
from gistmill.functions.token_lists import present
from gistmill.operators.extraction import is_article, classify_records
from gistmill.operators.joins import lookup_join
from gistmill.operators.ordering import add_range_slices, latest_per_key
from gistmill.schemas import ARTICLE_COLUMNS
from gistmill.sources.scratch import Stored, store

EDIT_ORDER = ("edited_at", "edit_id")

LATE_AFTER_SECONDS = 3600

_CONTENT_COLUMNS = ARTICLE_COLUMNS[1:]
_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def parse_edits(edits: DataFrame) -> DataFrame:
    """Replace ``page_xml`` with ``is_article`` and the content columns, which are null for non-articles."""
    masked = edits.withColumn(
        "page_xml", F.when(~F.col("is_deleted"), F.col("page_xml"))
    )
    content = {name: F.when(is_article(), F.col(name)) for name in _CONTENT_COLUMNS}
    return (
        classify_records(masked)
        .withColumns({"is_article": is_article(), **content})
        .drop("id", "page_xml", "verdict")
    )


def latest_page_states(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each page, with the resulting article, if any.

    Superseded edits are discarded before any markup is cleaned.
    """
    latest_edits = latest_per_key(
        edits.select("page_id", *EDIT_ORDER, "is_deleted", "page_xml"),
        "page_id",
        EDIT_ORDER,
    )
    return parse_edits(latest_edits).select(
        F.col("page_id").alias("id"), *EDIT_ORDER, "is_article", *_CONTENT_COLUMNS
    )


def apply_page_states(articles: DataFrame, states: DataFrame) -> DataFrame | None:
    """Merge the materialized ``latest_page_states`` into the articles, or return None if no row would change.

    An edited page is upserted if its latest edit yields an article, and deleted otherwise.
    """
    edited_ids = store(states.select("id"), "edited-ids")
    before = lookup_join(
        articles.select(*ARTICLE_COLUMNS), edited_ids, "id", "left_semi"
    )
    after = states.filter("is_article").select(*ARTICLE_COLUMNS)
    row_digest = sha256_digest(F.to_json(F.struct(*ARTICLE_COLUMNS))).alias("digest")
    row_deltas = before.select(row_digest, F.lit(-1).alias("sign")).union(
        after.select(row_digest, F.lit(1))
    )
    if (
        row_deltas.groupBy("digest")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .isEmpty()
    ):
        edited_ids.release()
        return None
    return (
        lookup_join(articles, edited_ids, "id", "left_anti")
        .select(*ARTICLE_COLUMNS)
        .unionByName(after)
    )


def classify_changes(articles: DataFrame, edits: DataFrame) -> DataFrame:
    """Classify each edited page as added, removed, changed, unchanged or ignored (no article before or after).

    Versions are compared by digest to avoid shuffling stored text. If the edited ids can be broadcast,
    unedited articles are filtered out before hashing.
    """
    links = F.to_json(F.sort_array(F.array_distinct(present("internal_links"))))
    fields = {
        "title": null_to_empty("title"),
        "summary": null_to_empty("summary"),
        "body": null_to_empty("body"),
        "links": links,
    }
    digests = F.struct(
        *(sha256_digest(content).alias(field) for field, content in fields.items())
    )

    edited_ids = _edited_ids(edits)
    candidates = (
        lookup_join(articles, edited_ids, "id", "left_semi")
        if edited_ids.fits_broadcast
        else articles
    )
    before = candidates.select("id", digests.alias("old"))
    after = latest_page_states(edits).select(
        "id", F.when(F.col("is_article"), digests).alias("new")
    )

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull() & new.isNull(), "ignored")
        .when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "unchanged")
        .otherwise("changed")
    )
    return after.join(before, "id", "left").select(
        F.col("id").alias("page_id"),
        change_kind.alias("change_kind"),
        *((old[field] != new[field]).alias(f"{field}_changed") for field in fields),
    )


def build_summary_history(edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each edited page's summary, with a validity interval per version.

    A version is a maximal run of consecutive edits with the same summary. To mitigate skew from heavily edited
    pages, runs are first computed within range partitions of the ordered feed. Only a page's first and last run
    in each partition are then regrouped by page and merged across partition boundaries.
    """
    parsed_edits = parse_edits(edits).select(
        "page_id",
        F.col("edit_id").alias("first_edit_id"),
        "summary",
        F.col("edited_at").alias("valid_from"),
    )
    single_edit_runs = add_range_slices(
        parsed_edits.distinct(), "page_id", "valid_from", "first_edit_id"
    ).withColumns(
        {"valid_to": F.lit(None).cast("timestamp_ltz"), "edit_count": F.lit(1)}
    )
    runs = _merge_runs(single_edit_runs, ["page_id", "slice"])
    is_interior = ~F.col("opens_scope") & F.col("valid_to").isNotNull()
    merged = _merge_runs(
        runs.withColumn("alone", F.when(is_interior, F.col("first_edit_id"))),
        ["page_id", "alone"],
    )
    versions = merged.filter(F.col("summary").isNotNull())
    return versions.select(
        "page_id", "first_edit_id", "summary", "valid_from", "valid_to", "edit_count"
    )


def daily_edit_counts(edits: DataFrame) -> DataFrame:
    """Count edits per UTC edit date: total, deletions, valid articles, rejections and late arrivals.

    Supports streaming. Edits are classified before deduplication, so no page text is shuffled or kept as state.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("edited_at")
    epoch_day = F.floor(F.unix_seconds("edited_at") / _SECONDS_PER_DAY).cast("int")
    outcomes = parse_edits(edits).select(
        "edit_id",
        F.date_from_unix_date(epoch_day).alias("edit_day"),
        "is_deleted",
        "is_article",
        (delay_micros > LATE_AFTER_SECONDS * _MICROS_PER_SECOND).alias("is_late"),
    )
    return (
        outcomes.dropDuplicates(["edit_id"])
        .groupBy("edit_day")
        .agg(
            F.count("*").alias("edit_count"),
            F.count_if("is_deleted").alias("deleted_count"),
            F.count_if("is_article").alias("article_count"),
            F.count_if(~F.col("is_deleted") & ~F.col("is_article")).alias(
                "rejected_count"
            ),
            F.count_if("is_late").alias("late_count"),
        )
    )


def _edited_ids(edits: DataFrame) -> Stored:
    return store(edits.select(F.col("page_id").alias("id")).distinct(), "edited-ids")


def _merge_runs(runs: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Within each window partition, merge every open-ended run with the next one if their summaries match."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from", "first_edit_id")
    continues_run = F.lag("valid_to").over(window).isNull() & F.col(
        "summary"
    ).eqNullSafe(F.lag("summary").over(window))
    flagged = runs.withColumns(
        {
            "position": F.row_number().over(window),
            "continues": continues_run,
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    run_start_id = F.when(
        (F.col("position") == 1) | ~F.col("continues"), F.col("first_edit_id")
    )
    return (
        flagged.withColumn(
            "first_edit_id", F.last(run_start_id, ignorenulls=True).over(window)
        )
        .groupBy(*partition_cols, "first_edit_id", "summary")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.when(F.count("valid_to") == F.count("*"), F.max("valid_to")).alias(
                "valid_to"
            ),
            F.sum("edit_count").alias("edit_count"),
            (F.min("position") == 1).alias("opens_scope"),
        )
    )
