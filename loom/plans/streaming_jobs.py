"""Incremental jobs run over the tables as arriving data.

Each job streams the table's files through its streaming query into a fresh
state folder under the shared checkpoint folder, runs until every available
file is processed, and returns the table the query keeps current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loom.session import read_table, table_path, work_dir
from loom.streaming import feed
from loom.streaming import jobs as S
from loom.streaming.merge import current_edges, merge_edge_files


def _source(data_dir: str, name: str) -> str:
    # A glob so the file source accepts a single-file table as well as a folder of parts.
    return table_path(data_dir, name) + "*"


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept current by a streaming query over the corpus files."""
    state = work_dir(spark, "streaming_word_count")
    S.run_word_count(spark, _source(data_dir, "corpus_lines"), state)
    return S.current_word_count(spark, state)


def streaming_edge_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node degrees kept current by a streaming query over the edge files."""
    state = work_dir(spark, "streaming_edge_degrees")
    S.run_edge_degrees(spark, _source(data_dir, "edge_lines"), state)
    return S.current_edge_degrees(spark, state)


def streaming_json_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text field of each feed line, appended exactly once by a streaming query."""
    state = work_dir(spark, "streaming_json_text_extract")
    S.run_json_extract(spark, _source(data_dir, "json_records"), state)
    return S.current_json_text(spark, state)


def streaming_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's records by id, each in its newest version with its arrivals, kept current by a
    streaming query that sets unreadable lines aside."""
    state = work_dir(spark, "streaming_feed_records")
    feed.run_feed_records(spark, _source(data_dir, "json_records"), state)
    return feed.current_feed_records(spark, state)


def streaming_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch history kept current by a streaming query over batch logs."""
    state = work_dir(spark, "streaming_training_history")
    S.run_training_history(spark, _source(data_dir, "batch_log"), state)
    return S.current_training_history(spark, state)


def incremental_edge_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges every edge-list file into a fresh edge table, then reruns the merge, which adds nothing."""
    table = os.path.join(work_dir(spark, "incremental_edge_merge"), "table")
    lines = read_table(spark, data_dir, "edge_lines")
    merge_edge_files(lines, table)
    merge_edge_files(lines, table)
    return current_edges(spark, table)


INCREMENTAL_EDGE_MERGE_SQL = r"""
WITH parsed AS (
  SELECT file,
         TRY_CAST(regexp_extract(line, '([0-9]+)[ \t]+([0-9]+)', 1) AS BIGINT) AS u,
         TRY_CAST(regexp_extract(line, '([0-9]+)[ \t]+([0-9]+)', 2) AS BIGINT) AS v
  FROM edge_lines)
SELECT least(u, v) AS src, greatest(u, v) AS dst, min(file) AS first_file
FROM parsed WHERE u IS NOT NULL AND v IS NOT NULL AND u <> v
GROUP BY 1, 2
"""

FEED_RECORDS_SQL = r"""
WITH objects AS (SELECT * FROM json_records WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
lines AS (
  SELECT *, TRY_CAST(json_extract_string(line, '$.id') AS BIGINT) AS record_id
  FROM objects
  WHERE json_type(line, '$.id') IN ('BIGINT', 'UBIGINT')
     OR (json_type(line, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.id'), '[0-9]+'))),
newest AS (
  SELECT *, min(received_at) OVER ids AS first_received, max(received_at) OVER ids AS last_received, count(*) OVER ids AS deliveries
  FROM lines WHERE record_id IS NOT NULL
  WINDOW ids AS (PARTITION BY record_id)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, file DESC, line_no DESC) = 1),
fields AS (
  SELECT *, CASE WHEN json_type(line, '$.created_at') = 'VARCHAR' THEN json_extract_string(line, '$.created_at') END AS created
  FROM newest)
SELECT record_id,
  CASE WHEN regexp_full_match(created, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(created, '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
  CASE WHEN json_type(line, '$.user.handle') = 'VARCHAR' THEN json_extract_string(line, '$.user.handle') END AS handle,
  CASE WHEN json_type(line, '$.lang') = 'VARCHAR' THEN json_extract_string(line, '$.lang') END AS lang,
  json_extract_string(line, '$.text') AS text,
  first_received AT TIME ZONE 'UTC' AS first_received, last_received AT TIME ZONE 'UTC' AS last_received, deliveries
FROM fields
"""
