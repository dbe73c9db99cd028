"""Table and stream readers with declared schemas."""

from moodline.sources.tables import (
    FEED_POSTS,
    SENTIMENT_RATINGS,
    STORE_CELLS,
    TOPIC_RECORDS,
    TRACKED_TERMS,
    WORD_WEIGHTS,
    SchemaMismatch,
    read_table,
    table_path,
)
