"""Parse and audit paginated responses from the reporting service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.json_text import RECORD_SCHEMA, serialize_header, parse_json
from cartcast.names import DAY
from cartcast.operators.frames import with_pushdown_barrier

PAGE_TYPE = f"""STRUCT<reports: ARRAY<STRUCT<
    columnHeader: STRUCT<
        dimensions: ARRAY<STRING>,
        metricHeader: STRUCT<metricHeaderEntries: ARRAY<STRUCT<name: STRING>>>>,
    data: STRUCT<rows: ARRAY<{RECORD_SCHEMA}>>,
    nextPageToken: STRING>>>"""
_RECORD_TEXTS_TYPE = "STRUCT<reports: ARRAY<STRUCT<data: STRUCT<rows: ARRAY<STRING>>>>>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``report``: the first report in the body, or null if the page cannot be parsed."""
    return with_pushdown_barrier(
        pages, report=parse_json("body", PAGE_TYPE, "get(doc.reports, 0)")
    )


def explode_pages(pages: DataFrame, with_json: bool = False) -> DataFrame:
    """Explode pages into one row per record, with its values and the page's field names.

    Each unparseable page also yields one row, so that finding them needs no second pass. That row
    has position 0, the ``unreadable_body`` and a ``reason``; both columns are null for records.

    ``with_json`` populates ``record_json`` with the full record, including undeclared fields.
    """
    page_cols = ("page_id", "report_type", DAY, "fetched_at")
    raw_json = parse_json(
        "body", _RECORD_TEXTS_TYPE, "nvl(get(doc.reports, 0).data.rows, array())"
    )
    pages = pages.withColumn(
        "texts", raw_json if with_json else F.array().cast("array<string>")
    )
    parsed = parse_pages(pages).selectExpr(
        *page_cols,
        "report.columnHeader.dimensions AS dimension_names",
        "report.columnHeader.metricHeader.metricHeaderEntries.name AS metric_names",
        "if(report IS NULL, body, NULL) AS unreadable_body",
        """CASE WHEN body IS NULL THEN 'missing_body'
                WHEN report IS NULL THEN 'unreadable_body' END AS reason""",
        "if(report IS NULL, array(NULL), report.data.rows) AS records",
        "texts",
    )
    header = serialize_header(F.col("dimension_names"), F.col("metric_names"))
    with_meta = parsed.withColumn("json_meta", header)
    exploded = with_meta.selectExpr(
        "*", "posexplode(arrays_zip(records, texts)) AS (place, entry)"
    )
    return exploded.selectExpr(
        "* EXCEPT (records, texts, place, entry)",
        "if(reason IS NULL, place + 1, 0) AS row_position",
        "entry.records.dimensions AS dimensions",
        "get(entry.records.metrics, 0).values AS metric_values",
        "entry.texts AS record_json",
    )


def audit_pulls(pages: DataFrame) -> DataFrame:
    """Return one row per pull with its page counts, record count and completeness status.

    Each page supplies its own token and requires two to be present in its pull: the null token of
    the first page and its next-page token. Aggregating by token detects missing pages without a
    self-join.
    """
    token_refs = parse_pages(pages).selectExpr(
        "pull_id",
        f"struct(page_id, report_type, {DAY}) AS page",
        "report IS NULL AS unreadable",
        "coalesce(array_size(report.data.rows), 0) AS records",
        """stack(3, page_token, true, NULL, false, nullif(report.nextPageToken, ''), false)
           AS (token, supplied)""",
    )
    token_counts = token_refs.groupBy("pull_id", "token").agg(
        F.min("page").alias("page"),
        F.count_if("supplied").alias("pages"),
        F.expr("count_if(supplied AND unreadable) AS unreadable_pages"),
        F.expr("sum(if(supplied, records, 0)) AS records"),
    )
    pulls = token_counts.groupBy("pull_id").agg(
        F.min("page").alias("page"),
        *(
            F.sum(column).alias(column)
            for column in ("pages", "unreadable_pages", "records")
        ),
        F.expr("bool_or(pages = 0) AS has_gap"),
    )
    return pulls.selectExpr(
        "pull_id",
        "page.report_type",
        f"page.{DAY}",
        "pages",
        "unreadable_pages",
        "records",
        """CASE WHEN unreadable_pages > 0 THEN 'broken'
                WHEN has_gap THEN 'cut_short'
                WHEN records = 0 THEN 'empty'
                ELSE 'complete' END AS status""",
    )
