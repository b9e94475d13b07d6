"""DuckDB SQL statements for the reports in :mod:`tallyframe.plans.queries`.

Each constant states, over the same tables registered as views under their
own names, what one report returns. The statements are written directly
from the report's definition with DuckDB's own functions (RE2 regular
expressions, list functions), independently of the Spark code, so tests can
compare the two. Reports whose result is an estimate, or that need gzip or
UTF-8 repair, which DuckDB SQL cannot express, have no constant.
"""

from __future__ import annotations

# White space: space, TAB, LF, VT, FF, CR (RE2 syntax; DuckDB's \s has no VT).
_WS = r"[ \t\n\x0B\f\r]"
_NON_WS_RUN = r"[^ \t\n\x0B\f\r]+"
# A token holding a character above U+0020 is a word.
_WORD_CHAR = r"[^\x00-\x20]"


def _raw_tokens(line: str) -> str:
    """List of raw tokens of ``line`` (Java ``split("\\s+")`` semantics)."""
    return (
        f"(CASE WHEN {line} = '' THEN [''] "
        f"WHEN regexp_matches({line}, '^{_WS}+$') THEN []::VARCHAR[] "
        f"WHEN regexp_matches({line}, '^{_WS}') THEN list_prepend('', regexp_extract_all({line}, '{_NON_WS_RUN}')) "
        f"ELSE regexp_extract_all({line}, '{_NON_WS_RUN}') END)"
    )


def word_list_sql(line: str) -> str:
    """List of the non-blank words of ``line``."""
    return f"list_filter(regexp_extract_all({line}, '{_NON_WS_RUN}'), lambda w: regexp_matches(w, '{_WORD_CHAR}'))"


# Parsed amount lines: fields, key, amount text, value and failure reason.
_CLASSIFY = rf"""
SELECT *,
  f[1] AS key,
  CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS value,
  CASE WHEN f IS NULL OR len(f) < 2 THEN 'missing_amount'
       WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') THEN 'bad_amount'
       WHEN TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason
FROM (SELECT *, {_raw_tokens('line')} AS f FROM {{table}})
"""

# Strictly parsed amount_lines: a malformed line raises.
_AMOUNTS = f"""
amounts AS (
  SELECT path, "offset", file_time, key,
         CASE WHEN reason IS NULL THEN value ELSE error('malformed line: ' || line) END AS value
  FROM ({_CLASSIFY.format(table='amount_lines')})
)"""

_ROUTE = "CASE key WHEN 'xiaomi' THEN 0 WHEN 'huawei' THEN 1 WHEN 'iphone7' THEN 2 ELSE 3 END"

_TOTALS = f"""WITH {_AMOUNTS},
totals AS (SELECT key, CAST(sum(value) AS BIGINT) AS total, count(*) AS cnt FROM amounts GROUP BY key)"""

# Latest delivery of every path, repeated rows once, classified.
_LATEST_INBOX = f"""
latest AS (
  SELECT path, arg_max(delivery_id, (arrived, delivery_id)) AS delivery_id FROM amount_inbox GROUP BY path
),
kept AS (
  SELECT DISTINCT ON (delivery_id, "offset") i.* FROM amount_inbox i JOIN latest USING (path, delivery_id)
),
kept_classified AS ({_CLASSIFY.format(table='kept')})"""

_TOKENS = f"""
SELECT path, "offset", unnest(range(len(t)))::INTEGER AS pos, unnest(t) AS word
FROM (SELECT path, "offset", {_raw_tokens('line')} AS t FROM text_lines)"""

_WORD_COUNT = f"""
SELECT word, count(*) AS cnt FROM (SELECT unnest({word_list_sql('line')}) AS word FROM text_lines) GROUP BY word"""

_RAW_COUNT = f"""
SELECT word, count(*) AS cnt FROM (SELECT unnest({_raw_tokens('line')}) AS word FROM text_lines) GROUP BY word"""

_SHARD_COUNTS = """
SELECT CASE WHEN strpos(line, chr(9)) > 0 AND regexp_full_match(substr(line, strpos(line, chr(9)) + 1), '[0-9]+')
            THEN split_part(line, chr(9), 1) ELSE error('bad count line: ' || line) END AS word,
       CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT) AS cnt
FROM count_shards"""

_DATA_FILES = r"""
SELECT * FROM raw_files WHERE octet_length(content) > 0 AND NOT regexp_matches(path, '(^|/)[._]')"""

_LISTING_DATA_FILES = r"""
SELECT * FROM fs_listing WHERE NOT is_dir AND length > 0 AND NOT regexp_matches(path, '(^|/)[._]')"""

SCAN_WHOLE_FILES_SQL = f"SELECT path, CAST(octet_length(content) AS BIGINT) AS length, content FROM ({_DATA_FILES})"

FILE_CHECKSUMS_SQL = f"SELECT path, CAST(octet_length(content) AS BIGINT) AS length, md5(content) AS md5 FROM ({_DATA_FILES})"

DUPLICATE_FILE_GROUPS_SQL = f"""
SELECT md5(content) AS md5, count(*) AS files, CAST(any_value(octet_length(content)) AS BIGINT) AS length,
       min(path) AS first_path
FROM ({_DATA_FILES}) GROUP BY md5(content) HAVING count(*) >= 2"""

DIRECTORY_USAGE_SQL = r"""
SELECT CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS directory,
       count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes,
       CAST(sum(length * replication) AS BIGINT) AS stored_bytes,
       count(*) FILTER (WHERE length < block_size) AS small_files
FROM fs_listing WHERE NOT is_dir GROUP BY 1"""

FILE_INVENTORY_SQL = f"SELECT path, length, replication FROM ({_LISTING_DATA_FILES})"

REPLICATION_SUMMARY_SQL = """
SELECT replication, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes,
       CAST(sum(length * replication) AS BIGINT) AS stored_bytes
FROM fs_listing WHERE NOT is_dir GROUP BY replication"""

LARGEST_FILES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY length DESC, path) AS INTEGER) AS rank, path, length
FROM ({_LISTING_DATA_FILES}) ORDER BY length DESC, path LIMIT 100"""

OWNER_USAGE_SQL = """
SELECT owner, count(*) FILTER (WHERE NOT is_dir) AS files, count(*) FILTER (WHERE is_dir) AS dirs,
       CAST(coalesce(sum(length) FILTER (WHERE NOT is_dir), 0) AS BIGINT) AS bytes,
       CAST(coalesce(sum(length * replication) FILTER (WHERE NOT is_dir), 0) AS BIGINT) AS stored_bytes
FROM fs_listing GROUP BY owner"""

WORD_COUNT_SQL = _WORD_COUNT
WORD_COUNT_RAW_SQL = _RAW_COUNT
WORD_COUNT_COMBINER_SQL = _RAW_COUNT
STREAMING_WORD_COUNT_SQL = _WORD_COUNT

DOCUMENTS_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt FROM (SELECT unnest({word_list_sql('text')}) AS word FROM documents) GROUP BY word"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT path, word, count(*) AS cnt FROM (SELECT path, unnest({word_list_sql('line')}) AS word FROM text_lines)
GROUP BY path, word"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM ({_WORD_COUNT}) ORDER BY cnt DESC, word LIMIT 100"""

VOCABULARY_SIZE_SQL = f"""
SELECT count(DISTINCT rid) AS lines,
       count(*) FILTER (WHERE regexp_matches(word, '{_WORD_CHAR}')) AS tokens,
       count(word) FILTER (WHERE NOT regexp_matches(word, '{_WORD_CHAR}')) AS blank_tokens,
       count(DISTINCT word) FILTER (WHERE regexp_matches(word, '{_WORD_CHAR}')) AS distinct_words
FROM (SELECT rid, unnest(CASE WHEN len(t) = 0 THEN [NULL] ELSE t END) AS word
      FROM (SELECT row_number() OVER () AS rid, coalesce({_raw_tokens('line')}, []::VARCHAR[]) AS t FROM text_lines))"""

TOKENIZE_WHITESPACE_SQL = _TOKENS

FILTER_BLANK_TOKENS_SQL = f"SELECT * FROM ({_TOKENS}) WHERE regexp_matches(word, '{_WORD_CHAR}')"

MERGE_PARTIAL_COUNTS_SQL = f"SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM ({_SHARD_COUNTS}) GROUP BY word"

MERGE_COUNTS_WITH_NEW_TEXT_SQL = f"""
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM ({_SHARD_COUNTS} UNION ALL {_RAW_COUNT}) GROUP BY word"""

PARSE_KEY_VALUE_SQL = f"""WITH {_AMOUNTS} SELECT path, "offset", key, value FROM amounts"""

COUNT_BY_KEY_SQL = f"{_TOTALS} SELECT key, cnt FROM totals"

SUM_BY_KEY_SQL = f"{_TOTALS} SELECT key, total FROM totals"

KEY_COUNT_AND_TOTAL_SQL = f"{_TOTALS} SELECT key, cnt, total FROM totals"

SINK_KV_TEXT_SQL = f"{_TOTALS} SELECT key || chr(9) || CAST(total AS VARCHAR) AS line FROM totals"

PARTITIONED_KEY_TOTALS_SQL = f"{_TOTALS} SELECT CAST({_ROUTE} AS INTEGER) AS bucket, key, total FROM totals"
PARTITIONED_KEY_TOTALS_FLAT_SQL = PARTITIONED_KEY_TOTALS_SQL
STREAMING_KEY_TOTALS_SQL = PARTITIONED_KEY_TOTALS_SQL

ROUTE_BY_KEY_SQL = f"{_TOTALS} SELECT CAST({_ROUTE} AS INTEGER) AS bucket, key FROM totals"

SORT_WITHIN_PARTITIONS_SQL = f"""{_TOTALS}
SELECT bucket, key, CAST(row_number() OVER (PARTITION BY bucket ORDER BY key) - 1 AS INTEGER) AS pos
FROM (SELECT CAST({_ROUTE} AS INTEGER) AS bucket, key FROM totals)"""

ROUTE_BY_TABLE_SQL = f"""{_TOTALS}
SELECT CAST(coalesce(r.bucket, (SELECT max(bucket) + 1 FROM key_routes)) AS INTEGER) AS bucket, t.key, t.total
FROM totals t LEFT JOIN key_routes r ON t.key = r.key"""

BUCKET_SUMMARY_SQL = f"""{_TOTALS}
SELECT CAST(b.bucket AS INTEGER) AS bucket, count(t.key) AS keys, CAST(coalesce(sum(t.cnt), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(t.total), 0) AS BIGINT) AS total
FROM (SELECT unnest(range(4)) AS bucket) b
LEFT JOIN (SELECT {_ROUTE} AS bucket, key, cnt, total FROM totals) t USING (bucket)
GROUP BY b.bucket"""

DAILY_BUCKET_TOTALS_SQL = f"""WITH {_AMOUNTS},
daily AS (
  SELECT CAST(timezone('UTC', file_time) AS DATE) AS day, key, count(*) AS lines, sum(value) AS total
  FROM amounts GROUP BY 1, 2
)
SELECT day, CAST({_ROUTE} AS INTEGER) AS bucket, count(*) AS keys, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(total) AS BIGINT) AS total
FROM daily GROUP BY 1, 2"""

KEY_TOTALS_BY_FILE_SQL = f"""WITH {_AMOUNTS}
SELECT path, key, count(*) AS lines, CAST(sum(value) AS BIGINT) AS total FROM amounts GROUP BY path, key"""

DAILY_KEY_TOTALS_SQL = f"""WITH {_AMOUNTS}
SELECT CAST(timezone('UTC', file_time) AS DATE) AS day, key, count(*) AS lines, CAST(sum(value) AS BIGINT) AS total
FROM amounts GROUP BY 1, 2"""

SINK_OVERWRITE_SQL = "SELECT line FROM amount_lines"
SINK_APPEND_SQL = "SELECT line FROM text_lines UNION ALL SELECT line FROM amount_lines"
SINK_TEXT_LINES_SQL = "SELECT line FROM text_lines"
SINK_ERROR_IF_EXISTS_SQL = "SELECT line FROM text_lines"

VALIDATE_AMOUNT_LINES_SQL = f"""
SELECT delivery_id, path, "offset", line, reason FROM ({_CLASSIFY.format(table='amount_inbox')}) WHERE reason IS NOT NULL"""

MALFORMED_LINES_BY_FILE_SQL = f"""
SELECT delivery_id, path, reason, count(*) AS bad_lines
FROM ({_CLASSIFY.format(table='amount_inbox')}) WHERE reason IS NOT NULL GROUP BY delivery_id, path, reason"""

KEY_TOTALS_WITH_QUARANTINE_SQL = f"""
SELECT key, count(*) AS lines, CAST(sum(value) AS BIGINT) AS total
FROM ({_CLASSIFY.format(table='amount_inbox')}) WHERE reason IS NULL GROUP BY key"""

UPSERT_DELIVERY_KEY_TOTALS_SQL = f"""WITH {_LATEST_INBOX}
SELECT key, count(*) AS lines, CAST(sum(value) AS BIGINT) AS total FROM kept_classified WHERE reason IS NULL GROUP BY key"""
STREAMING_INBOX_KEY_TOTALS_SQL = UPSERT_DELIVERY_KEY_TOTALS_SQL

REDELIVERED_FILES_SQL = """
SELECT path, count(DISTINCT delivery_id) AS deliveries,
       timezone('UTC', min(arrived)) AS first_arrived, timezone('UTC', max(arrived)) AS last_arrived,
       arg_max(delivery_id, (arrived, delivery_id)) AS latest_delivery_id
FROM amount_inbox GROUP BY path HAVING count(DISTINCT delivery_id) >= 2"""

MERGE_KEY_TOTALS_SQL = f"""WITH {_AMOUNTS}, {_LATEST_INBOX}
SELECT key, CAST(sum(value) AS BIGINT) AS total FROM (
  SELECT key, value FROM amounts
  UNION ALL SELECT key, value FROM kept_classified WHERE reason IS NULL
) GROUP BY key"""


LATE_AMOUNT_FILES_SQL = r"""
SELECT path, folder_date, timezone('UTC', file_time) AS file_time, CAST(date_diff('day', folder_date, CAST(timezone('UTC', file_time) AS DATE)) AS INTEGER) AS days_late, lines
FROM (
  SELECT path, TRY_CAST(nullif(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS folder_date,
         max(file_time) AS file_time, count(*) AS lines
  FROM amount_lines GROUP BY path
) WHERE date_diff('day', folder_date, CAST(timezone('UTC', file_time) AS DATE)) > 0"""

LATE_DELIVERIES_SQL = r"""
SELECT delivery_id, path, folder_date, timezone('UTC', arrived) AS arrived,
       CAST(date_diff('day', folder_date, CAST(timezone('UTC', arrived) AS DATE)) AS INTEGER) AS days_late, lines
FROM (
  SELECT delivery_id, path, TRY_CAST(nullif(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS folder_date,
         max(arrived) AS arrived, count(*) AS lines
  FROM amount_inbox GROUP BY delivery_id, path
) WHERE date_diff('day', folder_date, CAST(timezone('UTC', arrived) AS DATE)) > 0"""

REPEATED_TEXT_ROWS_SQL = """
SELECT path, count(*) AS rows, count(DISTINCT "offset") AS distinct_rows, count(*) - count(DISTINCT "offset") AS repeated_rows
FROM text_lines GROUP BY path HAVING count(*) > count(DISTINCT "offset")"""

SEARCH_INDEX_SQL = f"""
SELECT word, path, "offset", count(*) AS cnt
FROM (SELECT path, "offset", unnest({word_list_sql('line')}) AS word
      FROM (SELECT DISTINCT ON (path, "offset") * FROM text_lines))
GROUP BY ALL"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS (
  SELECT path, word, count(*) AS cnt
  FROM (SELECT path, unnest({word_list_sql('line')}) AS word FROM text_lines) GROUP BY ALL
),
scored AS (
  SELECT path, word, cnt, round(cnt * ln((SELECT count(DISTINCT path) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word, cnt, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""

# For each day and path with a delivery up to then, the delivery that counts;
# figures of all days are then compared with those of the day before.
KEY_TOTALS_HISTORY_SQL = f"""
WITH inbox AS (
  SELECT DISTINCT ON (delivery_id, "offset") *, CAST(timezone('UTC', arrived) AS DATE) AS arrived_day FROM amount_inbox
),
days AS (SELECT DISTINCT arrived_day AS day FROM inbox),
counting AS (
  SELECT day, path, arg_max(delivery_id, (arrived, delivery_id)) AS delivery_id
  FROM days JOIN inbox ON arrived_day <= day GROUP BY day, path
),
parsed AS ({_CLASSIFY.format(table='inbox')}),
per_file AS (
  SELECT path, delivery_id, key, count(*) AS n, sum(value) AS amount FROM parsed WHERE reason IS NULL GROUP BY ALL
),
figures AS (SELECT day, key, sum(n) AS lines, sum(amount) AS total FROM counting JOIN per_file USING (path, delivery_id) GROUP BY ALL),
every_day AS (
  SELECT day, key, coalesce(lines, 0) AS lines, coalesce(total, 0) AS total
  FROM days CROSS JOIN (SELECT DISTINCT key FROM figures) LEFT JOIN figures USING (day, key)
),
compared AS (
  SELECT *, lag(lines, 1, 0) OVER w AS lines_before, lag(total, 1, 0) OVER w AS total_before
  FROM every_day WINDOW w AS (PARTITION BY key ORDER BY day)
)
SELECT day, key, CAST(lines AS BIGINT) AS lines, CAST(total AS BIGINT) AS total
FROM compared WHERE lines <> lines_before OR total <> total_before"""

LOAD_WHOLE_DELIVERIES_SQL = f"""
WITH inbox AS (SELECT DISTINCT ON (delivery_id, "offset") * FROM amount_inbox),
summed AS (
  SELECT delivery_id, path, count(*) AS lines, count(reason) AS bad, sum(value) AS total
  FROM ({_CLASSIFY.format(table='inbox')}) GROUP BY ALL
)
SELECT delivery_id, path, bad = 0 AND TRY_CAST(total AS BIGINT) IS NOT NULL AS loaded, lines,
       CASE WHEN bad = 0 THEN TRY_CAST(total AS BIGINT) END AS total
FROM summed"""

PHRASE_SEARCH_SQL = f"""
WITH held AS (SELECT DISTINCT ON (path, "offset") path, "offset", {word_list_sql('line')} AS w FROM text_lines),
phrases AS (SELECT DISTINCT array_to_string(w, ' ') AS phrase FROM held WHERE len(w) BETWEEN 2 AND 5),
runs AS (
  SELECT path, "offset", w, n, unnest(range(1, len(w) - n + 2)) AS k
  FROM held, (SELECT unnest([2, 3, 4, 5]) AS n) WHERE len(w) >= n
)
SELECT phrase, path, "offset", count(*) AS cnt
FROM (SELECT path, "offset", array_to_string(w[k:k + n - 1], ' ') AS phrase FROM runs) JOIN phrases USING (phrase)
GROUP BY ALL"""

WORDS_USED_TOGETHER_SQL = f"""
WITH held AS (SELECT row_number() OVER () AS id, list_distinct({word_list_sql('line')}) AS w FROM text_lines),
rows AS (SELECT count(*) AS n FROM held WHERE len(w) > 0),
words AS (SELECT id, unnest(w) AS word FROM held),
frequent AS (SELECT word, count(*) AS held_by FROM words, rows GROUP BY word, n HAVING count(*) * 1000 >= n),
kept AS (SELECT id, word, held_by FROM words JOIN frequent USING (word))
SELECT a.word AS word_a, b.word AS word_b, count(*) AS lines,
       count(*)::DOUBLE * n / (a.held_by::DOUBLE * b.held_by) AS lift
FROM kept a JOIN kept b ON a.id = b.id AND a.word < b.word, rows
GROUP BY a.word, b.word, a.held_by, b.held_by, n HAVING count(*) * 1000 >= n"""

SUSPICIOUS_AMOUNTS_SQL = f"""
WITH {_AMOUNTS},
once AS (SELECT DISTINCT ON (path, "offset") path, "offset", key, value FROM amounts),
usual AS (SELECT key, quantile_disc(abs(value::HUGEINT), 0.5) AS usual_size FROM once GROUP BY key)
SELECT path, "offset", key, value AS amount, usual_size::BIGINT AS usual_size
FROM once JOIN usual USING (key) WHERE abs(value::HUGEINT) > 1000 * usual_size"""


REPORT_SQL = {
    "words_used_together": WORDS_USED_TOGETHER_SQL,
    "suspicious_amounts": SUSPICIOUS_AMOUNTS_SQL,
    "key_totals_history": KEY_TOTALS_HISTORY_SQL,
    "load_whole_deliveries": LOAD_WHOLE_DELIVERIES_SQL,
    "scan_whole_files": SCAN_WHOLE_FILES_SQL,
    "file_checksums": FILE_CHECKSUMS_SQL,
    "duplicate_file_groups": DUPLICATE_FILE_GROUPS_SQL,
    "directory_usage": DIRECTORY_USAGE_SQL,
    "file_inventory": FILE_INVENTORY_SQL,
    "replication_summary": REPLICATION_SUMMARY_SQL,
    "largest_files": LARGEST_FILES_SQL,
    "owner_usage": OWNER_USAGE_SQL,
    "word_count": WORD_COUNT_SQL,
    "word_count_raw": WORD_COUNT_RAW_SQL,
    "word_count_combiner": WORD_COUNT_COMBINER_SQL,
    "streaming_word_count": STREAMING_WORD_COUNT_SQL,
    "documents_word_count": DOCUMENTS_WORD_COUNT_SQL,
    "word_count_by_file": WORD_COUNT_BY_FILE_SQL,
    "top_words": TOP_WORDS_SQL,
    "vocabulary_size": VOCABULARY_SIZE_SQL,
    "tokenize_whitespace": TOKENIZE_WHITESPACE_SQL,
    "filter_blank_tokens": FILTER_BLANK_TOKENS_SQL,
    "merge_partial_counts": MERGE_PARTIAL_COUNTS_SQL,
    "merge_counts_with_new_text": MERGE_COUNTS_WITH_NEW_TEXT_SQL,
    "parse_key_value": PARSE_KEY_VALUE_SQL,
    "count_by_key": COUNT_BY_KEY_SQL,
    "sum_by_key": SUM_BY_KEY_SQL,
    "key_count_and_total": KEY_COUNT_AND_TOTAL_SQL,
    "sink_kv_text": SINK_KV_TEXT_SQL,
    "partitioned_key_totals": PARTITIONED_KEY_TOTALS_SQL,
    "partitioned_key_totals_flat": PARTITIONED_KEY_TOTALS_FLAT_SQL,
    "streaming_key_totals": STREAMING_KEY_TOTALS_SQL,
    "route_by_key": ROUTE_BY_KEY_SQL,
    "sort_within_partitions": SORT_WITHIN_PARTITIONS_SQL,
    "route_by_table": ROUTE_BY_TABLE_SQL,
    "bucket_summary": BUCKET_SUMMARY_SQL,
    "key_totals_by_file": KEY_TOTALS_BY_FILE_SQL,
    "daily_key_totals": DAILY_KEY_TOTALS_SQL,
    "sink_overwrite": SINK_OVERWRITE_SQL,
    "sink_append": SINK_APPEND_SQL,
    "sink_text_lines": SINK_TEXT_LINES_SQL,
    "sink_error_if_exists": SINK_ERROR_IF_EXISTS_SQL,
    "validate_amount_lines": VALIDATE_AMOUNT_LINES_SQL,
    "malformed_lines_by_file": MALFORMED_LINES_BY_FILE_SQL,
    "key_totals_with_quarantine": KEY_TOTALS_WITH_QUARANTINE_SQL,
    "upsert_delivery_key_totals": UPSERT_DELIVERY_KEY_TOTALS_SQL,
    "streaming_inbox_key_totals": STREAMING_INBOX_KEY_TOTALS_SQL,
    "redelivered_files": REDELIVERED_FILES_SQL,
    "merge_key_totals": MERGE_KEY_TOTALS_SQL,
    "late_amount_files": LATE_AMOUNT_FILES_SQL,
    "repeated_text_rows": REPEATED_TEXT_ROWS_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "daily_bucket_totals": DAILY_BUCKET_TOTALS_SQL,
}
