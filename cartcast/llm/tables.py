"""Table definitions for a text corpus."""

from cartcast.sources.catalog import keyed_table, typed_columns

DOCUMENTS = keyed_table(
    "documents",
    {"doc_id": "BIGINT"},
    typed_columns("STRING", "text", "lang", "source") | {"n_chars": "BIGINT"},
)
LABELS = keyed_table("labels", {"doc_id": "BIGINT"}, {"quality": "BIGINT"})
BENCHMARK = keyed_table("benchmark", {"item_id": "BIGINT"}, {"text": "STRING"})
PAGES = keyed_table(
    "pages", {"page_id": "BIGINT"}, typed_columns("STRING", "url", "html")
)
CONVERSATIONS = keyed_table(
    "conversations",
    typed_columns("BIGINT", "conv_id", "turn"),
    typed_columns("STRING", "role", "text"),
)
EMBEDDINGS = keyed_table(
    "embeddings", {"vec_id": "BIGINT"}, {"embedding": "ARRAY<DOUBLE>"}
)
