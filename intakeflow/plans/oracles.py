"""Reference SQL (DuckDB dialect) for queries whose result SQL can state directly.

Each constant computes one query's result from the landing tables, registered
as views under their table names, without sharing any code with the Spark jobs.
Tests compare the jobs with these on small data.
"""

from __future__ import annotations

# Delimited feed records: distinct (file, line), one trailing CR removed.
FEED_RECORDS_SQL = """
SELECT file_name, line_no, regexp_replace(any_value(line), '\\r$', '') AS record,
       any_value(file_mtime) AS file_mtime, split_part(file_name, '/', 3) AS feed
FROM feed_lines GROUP BY file_name, line_no
"""

# Every record split literally on its feed's delimiter, with the key fields when it has enough.
FEED_KEYS_SQL = f"""
WITH r AS ({FEED_RECORDS_SQL}),
f AS (
  SELECT *, CASE feed WHEN 'elig' THEN string_split(record, '|') WHEN 'pay' THEN string_split(record, ',')
                      WHEN 'prov' THEN string_split(record, chr(9)) WHEN 'rxc' THEN string_split(record, ';') END AS fields
  FROM r WHERE feed IN ('elig', 'pay', 'prov', 'rxc')
)
SELECT file_name, line_no, record, file_mtime, feed, len(fields) AS n_fields,
       CASE WHEN feed = 'elig' AND len(fields) >= 2 THEN [fields[1], fields[2]]
            WHEN feed = 'pay' AND len(fields) >= 2 THEN [fields[2]]
            WHEN feed = 'prov' AND len(fields) >= 4 THEN [fields[1], fields[4]]
            WHEN feed = 'rxc' AND len(fields) >= 5 THEN [fields[1], fields[4], fields[5]] END AS key
FROM f
"""

READ_FEED_RECORDS_SQL = f"SELECT file_name, line_no, record FROM ({FEED_RECORDS_SQL})"

KEY_BY_POSITIONS_SQL = f"""
SELECT file_name, line_no, key, array_to_string(key, '_') AS joined_key
FROM ({FEED_KEYS_SQL}) WHERE key IS NOT NULL
"""

QUARANTINE_SHORT_ROWS_SQL = f"""
SELECT file_name, line_no, record, CAST(n_fields AS INTEGER) AS n_fields FROM ({FEED_KEYS_SQL}) WHERE key IS NULL
"""

DEDUPE_DELIMITED_FEED_SQL = f"""
SELECT file_name, line_no, record, key,
       row_number() OVER (PARTITION BY file_name, key ORDER BY line_no) > 1 AS is_duplicate
FROM ({FEED_KEYS_SQL}) WHERE key IS NOT NULL
"""

DEDUPE_JOINED_KEY_SQL = f"""
SELECT file_name, line_no, array_to_string(key, '_') AS joined_key,
       row_number() OVER (PARTITION BY file_name, array_to_string(key, '_') ORDER BY line_no) > 1 AS is_duplicate
FROM ({FEED_KEYS_SQL}) WHERE key IS NOT NULL
"""

MARK_DUPLICATES_SQL = f"""
SELECT feed, file_name, line_no, key,
       row_number() OVER (PARTITION BY feed, key ORDER BY file_mtime, file_name, line_no) AS dup_rank,
       row_number() OVER (PARTITION BY feed, key ORDER BY file_mtime, file_name, line_no) > 1 AS is_duplicate
FROM ({FEED_KEYS_SQL}) WHERE key IS NOT NULL
"""

UNIQUE_RECORDS_SQL = f"""
SELECT feed, key, file_name, line_no, record FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, key ORDER BY file_mtime, file_name, line_no) AS rk
  FROM ({FEED_KEYS_SQL}) WHERE key IS NOT NULL) WHERE rk = 1
"""

DUPLICATE_RECORDS_SQL = f"""
SELECT feed, file_name, line_no, key, rk AS dup_rank, record FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, key ORDER BY file_mtime, file_name, line_no) AS rk
  FROM ({FEED_KEYS_SQL}) WHERE key IS NOT NULL) WHERE rk > 1
"""

CONFLICTING_DUPLICATES_SQL = f"""
SELECT file_name, key, count(*) AS n_records, count(DISTINCT record) AS n_variants,
       count(DISTINCT record) > 1 AS conflicting
FROM ({FEED_KEYS_SQL}) WHERE key IS NOT NULL GROUP BY file_name, key HAVING count(*) >= 2
"""

MERGE_FEED_MASTER_SQL = f"""
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, key ORDER BY line_no) AS rk
  FROM ({FEED_KEYS_SQL}) WHERE key IS NOT NULL)
SELECT feed, key, record, file_name, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, key ORDER BY file_mtime DESC, file_name DESC) AS latest
  FROM s WHERE rk = 1) WHERE latest = 1
"""

# X12 segments: distinct lines in order, CR/LF deleted, split on '~', empties dropped.
EDI_SEGMENTS_SQL = """
WITH l AS (SELECT file_name, line_no, any_value(line) AS line FROM edi_lines GROUP BY file_name, line_no),
t AS (SELECT file_name, replace(replace(string_agg(line, '' ORDER BY line_no), chr(13), ''), chr(10), '') AS text
      FROM l GROUP BY file_name),
p AS (SELECT file_name, unnest(string_split(text, '~')) AS segment, generate_subscripts(string_split(text, '~'), 1) AS i
      FROM t)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY i) AS seg_no, segment,
       split_part(segment, '*', 1) AS tag
FROM p WHERE segment <> ''
"""

READ_EDI_SEGMENTS_SQL = EDI_SEGMENTS_SQL

SCRUB_CLAIM_TEXT_SQL = f"""
SELECT file_name, seg_no, replace(segment, '!', '') AS segment FROM ({EDI_SEGMENTS_SQL})
WHERE replace(segment, '!', '') <> ''
"""

SEGMENT_TAG_PROFILE_SQL = f"""
SELECT tag, count(*) AS n_segments, count(DISTINCT file_name) AS n_files,
       CAST(max(len(string_split(regexp_replace(segment, '\\*+$', ''), '*'))) AS INTEGER) AS max_elements
FROM ({EDI_SEGMENTS_SQL}) GROUP BY tag
"""

REPEATED_CONTROL_NUMBERS_SQL = f"""
WITH g AS (SELECT file_name, string_split(regexp_replace(segment, '\\*+$', ''), '*') AS el
           FROM ({EDI_SEGMENTS_SQL}) WHERE tag = 'GS')
SELECT nullif(el[3], '') AS sender, nullif(el[7], '') AS control_no, count(*) AS n_groups,
       count(DISTINCT file_name) AS n_files
FROM g GROUP BY 1, 2 HAVING count(*) > 1
"""

PARSE_RUN_PARAMS_SQL = """
WITH p AS (
  SELECT param_file, submitted_at, json_valid(params_json) AND json_type(params_json) = 'OBJECT' AS ok,
         params_json AS j FROM run_params),
v AS (
  SELECT param_file, submitted_at, ok,
         CASE WHEN ok THEN json_extract_string(j, '$.feed_id') END AS feed_id,
         CASE WHEN ok THEN json_extract_string(j, '$.reg_id') END AS reg_id,
         CASE WHEN ok THEN json_extract_string(j, '$.input_file_path') END AS input_file_path,
         CASE WHEN ok THEN json_extract_string(j, '$.input_file_name') END AS input_file_name,
         CASE WHEN ok THEN json_extract_string(j, '$.trig_delim') END AS trig_delim,
         CASE WHEN ok THEN json_extract_string(j, '$.trig_dat_pos') END AS trig_dat_pos,
         CASE WHEN ok THEN json_extract_string(j, '$.file_format_type') END AS file_format_type,
         CASE WHEN ok THEN json_extract_string(j, '$.abort_ingestion_if_duplicate') END AS abort_flag,
         CASE WHEN ok THEN json_extract_string(j, '$.start_end_tag_name') END AS tag,
         CASE WHEN ok THEN json_extract_string(j, '$.primaryKey_Tag') END AS key_tags,
         CASE WHEN ok THEN json_extract_string(j, '$.delimiter') END AS delimiter,
         CASE WHEN ok THEN json_extract_string(j, '$.primaryKey_positions') END AS positions
  FROM p)
SELECT param_file, feed_id, reg_id, input_file_path, input_file_name, trig_delim, trig_dat_pos, file_format_type,
       abort_flag, coalesce(file_format_type = 'xml', false) AS is_xml, coalesce(abort_flag = 'yes', false) AS armed,
       coalesce(ok AND feed_id <> '' AND reg_id <> '' AND input_file_path <> '' AND input_file_name <> ''
         AND trig_delim <> '' AND regexp_full_match(trig_dat_pos, '[0-9]+') AND CAST(trig_dat_pos AS BIGINT) > 0
         AND CASE WHEN file_format_type = 'xml' THEN tag <> '' AND key_tags <> ''
                  ELSE delimiter <> '' AND regexp_full_match(positions, '\\s*[0-9]+\\s*(,\\s*[0-9]+\\s*)*') END,
         false) AS valid,
       submitted_at
FROM v
"""

# Loop numbers with plain windows over each whole file (DuckDB lists are 1-based: el[2] is element 1).
EDI_LOOPS_SQL = f"""
WITH s AS (
  SELECT file_name, seg_no, segment, tag, string_split(segment, '*') AS el
  FROM ({EDI_SEGMENTS_SQL})),
w AS (
  SELECT *,
    count(*) FILTER (WHERE tag = 'GS') OVER f AS group_no,
    count(*) FILTER (WHERE tag = 'ST') OVER f AS txn_no,
    count(*) FILTER (WHERE tag = 'HL') OVER f AS hl_no,
    count(*) FILTER (WHERE tag = 'CLM') OVER f AS claim_no,
    count(*) FILTER (WHERE tag = 'LX') OVER f AS line_no,
    count(*) FILTER (WHERE tag = 'ISA') OVER f AS isa_no,
    last_value(CASE WHEN tag IN ('ST','SE','GE','GS','IEA') THEN tag END IGNORE NULLS) OVER b AS span_before,
    last_value(CASE WHEN tag IN ('ST','SE','GS') THEN tag END IGNORE NULLS) OVER b AS short_span_before,
    last_value(CASE WHEN tag IN ('GS','ST','HL','CLM','LX','SE') THEN tag END IGNORE NULLS) OVER f AS scope,
    last_value(CASE WHEN tag IN ('GS','ST','SE','HL','CLM') THEN tag END IGNORE NULLS) OVER f AS claim_ctx,
    last_value(CASE WHEN tag IN ('GS','ST','SE','HL','CLM','LX') THEN tag END IGNORE NULLS) OVER f AS line_ctx,
    last_value(CASE WHEN tag IN ('ST','SE') THEN tag END IGNORE NULLS) OVER b AS txn_before,
    last_value(CASE WHEN tag = 'GS' THEN coalesce(el[2], '') END IGNORE NULLS) OVER f AS gs01,
    last_value(CASE WHEN tag = 'ST' THEN coalesce(el[2], '') END IGNORE NULLS) OVER f AS st01,
    last_value(CASE WHEN tag = 'ST' THEN seg_no END IGNORE NULLS) OVER f AS st_pos,
    min(CASE WHEN tag = 'GS' THEN seg_no END) OVER f AS first_gs
  FROM s WINDOW f AS (PARTITION BY file_name ORDER BY seg_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                b AS (PARTITION BY file_name ORDER BY seg_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT file_name, seg_no, segment, tag, el, group_no, txn_no, hl_no, claim_no, line_no, scope, isa_no,
       tag = 'ST' OR (coalesce(span_before, '') = 'ST' AND tag NOT IN ('GE', 'GS', 'IEA')) AS in_txn_span,
       tag = 'ST' OR (coalesce(short_span_before, '') = 'ST' AND tag <> 'GS') AS in_txn_short_span,
       coalesce(claim_ctx = 'CLM', false) AS in_claim,
       coalesce(claim_ctx = 'CLM' AND line_ctx = 'LX', false) AS in_line,
       coalesce(gs01 = 'HC' AND st01 = '837' AND (tag = 'ST' OR txn_before = 'ST') AND first_gs < st_pos, false) AS counted
FROM w
"""

ASSIGN_LOOPS_SQL = f"""
SELECT file_name, seg_no, tag, group_no, txn_no, hl_no, claim_no, line_no, scope, in_claim, in_line, counted
FROM ({EDI_LOOPS_SQL})
"""

GROUP_HEADERS_SQL = f"""
SELECT file_name, group_no, nullif(el[2], '') AS gs01, nullif(el[3], '') AS gs02, nullif(el[4], '') AS gs03,
       nullif(el[5], '') AS gs04, nullif(el[6], '') AS gs05, nullif(el[7], '') AS gs06, nullif(el[8], '') AS gs07,
       nullif(el[9], '') AS gs08
FROM ({EDI_LOOPS_SQL}) WHERE tag = 'GS' AND el[2] = 'HC'
"""

# Service lines with every parent found by joining on loop numbers.
EDI_LINE_FACTS_SQL = f"""
WITH l AS ({EDI_LOOPS_SQL}),
lx AS (SELECT file_name, line_no, claim_no, txn_no, group_no, el AS lx_el FROM l
       WHERE tag = 'LX' AND counted AND in_claim),
clm AS (SELECT file_name, claim_no, el AS clm_el FROM l WHERE tag = 'CLM' AND counted),
gs AS (SELECT file_name, group_no, el AS gs_el FROM l WHERE tag = 'GS'),
st AS (SELECT file_name, txn_no, el AS st_el FROM l WHERE tag = 'ST'),
bht AS (SELECT file_name, txn_no, arg_min(el, seg_no) AS bht_el FROM l
        WHERE tag = 'BHT' AND el[2] = '0019' AND txn_no > 0 GROUP BY ALL),
hi AS (SELECT file_name, claim_no, arg_min(el, seg_no) AS hi_el FROM l
       WHERE tag = 'HI' AND counted AND in_claim AND NOT in_line AND (el[2] LIKE 'ABK:%' OR el[2] LIKE 'BK:%')
       GROUP BY ALL),
moa AS (SELECT file_name, claim_no, arg_min(el, seg_no) AS moa_el FROM l
        WHERE tag = 'MOA' AND counted AND in_claim AND NOT in_line GROUP BY ALL),
sv1 AS (SELECT file_name, line_no, arg_min(el, seg_no) AS sv1_el FROM l WHERE tag = 'SV1' AND counted AND in_line GROUP BY ALL),
dtp AS (SELECT file_name, line_no, arg_min(el, seg_no) AS dtp_el FROM l
        WHERE tag = 'DTP' AND el[2] = '472' AND counted AND in_line GROUP BY ALL)
SELECT lx.file_name, lx.line_no, lx.claim_no, gs_el, st_el, bht_el, clm_el, hi_el, moa_el, lx_el, sv1_el, dtp_el
FROM lx JOIN clm USING (file_name, claim_no)
LEFT JOIN gs USING (file_name, group_no) LEFT JOIN st USING (file_name, txn_no) LEFT JOIN bht USING (file_name, txn_no)
LEFT JOIN hi USING (file_name, claim_no) LEFT JOIN moa USING (file_name, claim_no)
LEFT JOIN sv1 USING (file_name, line_no) LEFT JOIN dtp USING (file_name, line_no)
"""

CLAIM_LINES_SQL = f"""
SELECT file_name, line_no, claim_no, nullif(gs_el[7], '') AS gs06, nullif(st_el[3], '') AS st02,
       nullif(bht_el[4], '') AS bht03, nullif(clm_el[2], '') AS claim_id, nullif(clm_el[3], '') AS claim_amount,
       nullif(hi_el[2], '') AS hi01, nullif(moa_el[2], '') AS moa01, nullif(moa_el[3], '') AS moa02,
       nullif(lx_el[2], '') AS lx01, nullif(sv1_el[2], '') AS sv101, nullif(sv1_el[3], '') AS sv102,
       nullif(sv1_el[4], '') AS sv103, nullif(sv1_el[5], '') AS sv104
FROM ({EDI_LINE_FACTS_SQL})
"""

# Remark codes: distinct MOA03..MOA07 values present, a blank slot as null (kept through the distinct).
LINE_REMARKS_SQL = f"""
WITH f AS ({EDI_LINE_FACTS_SQL}),
r AS (SELECT file_name, line_no,
             list_distinct(list_transform(coalesce(moa_el[4:8], []), lambda x: coalesce(nullif(x, ''), chr(0)))) AS codes
      FROM f)
SELECT file_name, line_no, nullif(code, chr(0)) AS remark_code
FROM (SELECT file_name, line_no, unnest(CASE WHEN len(codes) = 0 THEN [NULL] ELSE codes END) AS code FROM r)
"""

CLM_SEGMENT_FIELDS_SQL = f"""
SELECT file_name, claim_no, CAST(len(string_split(regexp_replace(segment, '\\*+$', ''), '*')) - 1 AS INTEGER) AS n_elements,
       {", ".join(f"nullif(el[{i + 1}], '') AS clm{i:02d}" for i in range(1, 21))}
FROM ({EDI_LOOPS_SQL}) WHERE tag = 'CLM' AND counted
"""

CLAIM_ADJUDICATION_SQL = f"""
WITH l AS ({EDI_LOOPS_SQL}),
clm AS (SELECT file_name, claim_no, el AS clm_el FROM l WHERE tag = 'CLM' AND counted),
moa AS (SELECT file_name, claim_no, arg_min(el, seg_no) AS moa_el FROM l
        WHERE tag = 'MOA' AND counted AND in_claim AND NOT in_line GROUP BY ALL)
SELECT file_name, claim_no, nullif(clm_el[2], '') AS claim_id, moa_el IS NOT NULL AS has_moa,
       {", ".join(f"nullif(moa_el[{i + 1}], '') AS moa{i:02d}" for i in range(1, 10))}
FROM clm LEFT JOIN moa USING (file_name, claim_no)
"""

ORPHAN_CLAIM_ADJUSTMENTS_SQL = f"""
WITH l AS ({EDI_LOOPS_SQL}),
clm AS (SELECT file_name, claim_no, nullif(el[2], '') AS cid FROM l WHERE tag = 'CLM' AND counted)
SELECT l.file_name, l.seg_no, CASE WHEN l.in_claim THEN clm.cid END AS claim_id, l.segment AS cas
FROM l LEFT JOIN clm ON l.file_name = clm.file_name AND l.claim_no = clm.claim_no
WHERE l.tag = 'CAS' AND l.counted AND NOT l.in_line
"""

# The 36-column extract: line x distinct remark x every CAS triple of the line (a bag).
FLATTEN_CLAIMS_837P_SQL = f"""
WITH f AS ({EDI_LINE_FACTS_SQL}),
r AS (SELECT file_name, line_no,
             list_distinct(list_transform(coalesce(moa_el[4:8], []), lambda x: coalesce(nullif(x, ''), chr(0)))) AS codes
      FROM f),
rc AS (SELECT file_name, line_no, nullif(code, chr(0)) AS remark_code
       FROM (SELECT file_name, line_no, unnest(CASE WHEN len(codes) = 0 THEN [NULL] ELSE codes END) AS code FROM r)),
cas AS (SELECT file_name, line_no, el FROM ({EDI_LOOPS_SQL}) WHERE tag = 'CAS' AND counted AND in_line),
t AS (SELECT file_name, line_no, nullif(el[2], '') AS adj_group, nullif(el[3 * k], '') AS adj_reason,
             nullif(el[3 * k + 1], '') AS adj_amount
      FROM cas, range(1, 7) AS k(k)
      WHERE coalesce(el[3 * k], '') <> '' OR coalesce(el[3 * k + 1], '') <> '' OR coalesce(el[3 * k + 2], '') <> '')
SELECT nullif(gs_el[3], '') AS sender_code, nullif(gs_el[4], '') AS receiver_code, nullif(gs_el[7], '') AS group_control_no,
       nullif(st_el[3], '') AS txn_control_no, nullif(st_el[4], '') AS implementation_ref,
       nullif(bht_el[3], '') AS purpose_code, nullif(bht_el[4], '') AS batch_ref, nullif(bht_el[5], '') AS created_date,
       nullif(bht_el[6], '') AS created_time, nullif(bht_el[7], '') AS txn_type,
       '1' AS const_1, '2' AS const_2, '2' AS const_3,
       nullif(clm_el[2], '') AS claim_id, nullif(clm_el[3], '') AS claim_amount, nullif(clm_el[6], '') AS service_location,
       nullif(clm_el[8], '') AS assignment_code, nullif(clm_el[9], '') AS benefits_assigned,
       nullif(clm_el[10], '') AS release_of_info, nullif(clm_el[21], '') AS delay_reason,
       nullif(hi_el[2], '') AS principal_diagnosis, nullif(moa_el[2], '') AS reimbursement_rate,
       nullif(moa_el[3], '') AS payable_amount, rc.remark_code, nullif(lx_el[2], '') AS line_number,
       nullif(sv1_el[2], '') AS procedure_code, nullif(sv1_el[3], '') AS line_amount, nullif(sv1_el[4], '') AS unit_code,
       nullif(sv1_el[5], '') AS unit_count, nullif(dtp_el[2], '') AS date_qualifier, nullif(dtp_el[3], '') AS date_format,
       nullif(dtp_el[4], '') AS service_date, t.adj_group, t.adj_reason, t.adj_amount, 'CH' AS const_4
FROM f JOIN rc USING (file_name, line_no) LEFT JOIN t USING (file_name, line_no)
"""

VALIDATE_EDI_ENVELOPES_SQL = f"""
WITH l AS ({EDI_LOOPS_SQL}),
o AS (SELECT file_name,
             CASE tag WHEN 'ST' THEN 'transaction' WHEN 'GS' THEN 'group' ELSE 'interchange' END AS level,
             CASE tag WHEN 'ST' THEN txn_no WHEN 'GS' THEN group_no ELSE isa_no END AS ordinal,
             CASE tag WHEN 'ST' THEN el[3] WHEN 'GS' THEN el[7] ELSE el[14] END AS control_no,
             seg_no, txn_no, group_no
      FROM l WHERE tag IN ('ST', 'GS', 'ISA')),
c AS (SELECT file_name,
             CASE tag WHEN 'SE' THEN 'transaction' WHEN 'GE' THEN 'group' ELSE 'interchange' END AS level,
             CASE tag WHEN 'SE' THEN txn_no WHEN 'GE' THEN group_no ELSE isa_no END AS ordinal,
             el, seg_no, txn_no, group_no
      FROM l WHERE tag IN ('SE', 'GE', 'IEA')),
t AS (SELECT file_name, level, ordinal, arg_min(el, seg_no) AS t_el, min(seg_no) AS t_seg,
             arg_min(txn_no, seg_no) AS t_txn, arg_min(group_no, seg_no) AS t_grp
      FROM c GROUP BY ALL),
j AS (SELECT o.*, t.t_el, t.t_seg,
             CASE o.level WHEN 'transaction' THEN t.t_seg - o.seg_no + 1
                          WHEN 'group' THEN t.t_txn - o.txn_no ELSE t.t_grp - o.group_no END AS expected
      FROM o LEFT JOIN t USING (file_name, level, ordinal)),
p AS (SELECT *, CASE WHEN t_seg IS NULL THEN 'missing_trailer'
                     WHEN TRY_CAST(t_el[2] AS BIGINT) IS NULL OR TRY_CAST(t_el[2] AS BIGINT) <> expected THEN 'count_mismatch'
                     WHEN t_el[3] IS NULL OR control_no IS NULL OR t_el[3] <> control_no THEN 'control_mismatch' END AS problem
      FROM j)
SELECT file_name, level, ordinal, nullif(control_no, '') AS control_no, problem IS NULL AS ok, problem FROM p
"""

ASSEMBLE_TRANSACTIONS_SQL = f"""
WITH l AS ({EDI_LOOPS_SQL}),
sp AS (SELECT file_name, txn_no, count(*) AS n_segments, string_agg(segment || '~', '' ORDER BY seg_no) AS text
       FROM l WHERE in_txn_span GROUP BY ALL)
SELECT l.file_name, l.txn_no, nullif(el[2], '') AS st01, nullif(el[3], '') AS st02, sp.n_segments, sp.text
FROM l LEFT JOIN sp USING (file_name, txn_no) WHERE tag = 'ST'
"""

NON_CLAIM_TRANSACTIONS_SQL = f"""
WITH l AS ({EDI_LOOPS_SQL}),
sp AS (SELECT file_name, txn_no, count(*) AS n_segments FROM l WHERE in_txn_short_span GROUP BY ALL),
gs AS (SELECT file_name, group_no, nullif(el[2], '') AS gs01 FROM l WHERE tag = 'GS')
SELECT l.file_name, l.txn_no, gs.gs01, nullif(el[2], '') AS st01, nullif(el[3], '') AS st02, sp.n_segments
FROM l LEFT JOIN gs USING (file_name, group_no) LEFT JOIN sp USING (file_name, txn_no)
WHERE tag = 'ST' AND NOT counted
"""

CARRY_HEADERS_SQL = f"""
WITH l AS ({EDI_LOOPS_SQL}),
st AS (SELECT file_name, txn_no, nullif(el[3], '') AS st02 FROM l WHERE tag = 'ST'),
bht AS (SELECT file_name, txn_no, nullif(arg_min(el, seg_no)[4], '') AS bht03 FROM l
        WHERE tag = 'BHT' AND el[2] = '0019' AND txn_no > 0 GROUP BY ALL),
clm AS (SELECT file_name, claim_no, nullif(el[2], '') AS c FROM l WHERE tag = 'CLM' AND counted),
lx AS (SELECT file_name, line_no, nullif(el[2], '') AS x FROM l WHERE tag = 'LX' AND counted AND in_line)
SELECT l.file_name, l.seg_no, st.st02, bht.bht03, CASE WHEN l.in_claim THEN clm.c END AS clm01,
       CASE WHEN l.in_line THEN lx.x END AS lx01
FROM l LEFT JOIN st USING (file_name, txn_no) LEFT JOIN bht USING (file_name, txn_no)
LEFT JOIN clm USING (file_name, claim_no) LEFT JOIN lx USING (file_name, line_no)
WHERE l.counted
"""

LINE_CAS_SEGMENTS_SQL = f"""
WITH f AS ({EDI_LINE_FACTS_SQL}),
cas AS (SELECT file_name, line_no, segment,
               CAST(row_number() OVER (PARTITION BY file_name, line_no ORDER BY seg_no) AS INTEGER) AS cas_seq
        FROM ({EDI_LOOPS_SQL}) WHERE tag = 'CAS' AND counted AND in_line)
SELECT f.file_name, f.line_no, cas.cas_seq, cas.segment AS cas, nullif(dtp_el[3], '') AS date_format,
       nullif(dtp_el[4], '') AS service_date
FROM f LEFT JOIN cas USING (file_name, line_no)
"""

LINE_ADJUSTMENTS_SQL = f"""
WITH f AS ({EDI_LINE_FACTS_SQL}),
cas AS (SELECT file_name, line_no, el,
               CAST(row_number() OVER (PARTITION BY file_name, line_no ORDER BY seg_no) AS INTEGER) AS cas_seq
        FROM ({EDI_LOOPS_SQL}) WHERE tag = 'CAS' AND counted AND in_line)
SELECT file_name, line_no, cas_seq, CAST(k AS INTEGER) AS triple_no, nullif(el[2], '') AS adj_group,
       nullif(el[3 * k], '') AS adj_reason, nullif(el[3 * k + 1], '') AS adj_amount, nullif(el[3 * k + 2], '') AS adj_quantity
FROM cas SEMI JOIN f USING (file_name, line_no), range(1, 7) AS r(k)
WHERE coalesce(el[3 * k], '') <> '' OR coalesce(el[3 * k + 1], '') <> '' OR coalesce(el[3 * k + 2], '') <> ''
"""

TYPED_CLAIM_LINES_SQL = f"""
WITH f AS ({EDI_LINE_FACTS_SQL}),
v AS (SELECT file_name, line_no, string_split(nullif(sv1_el[2], ''), ':') AS sv101, nullif(sv1_el[3], '') AS c,
             nullif(sv1_el[5], '') AS u, nullif(dtp_el[3], '') AS fmt, nullif(dtp_el[4], '') AS d FROM f)
SELECT file_name, line_no, nullif(sv101[2], '') AS procedure, nullif(sv101[3], '') AS modifier,
       CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(c AS DECIMAL(18, 2)) END AS charge,
       CASE WHEN regexp_full_match(u, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(u AS DECIMAL(18, 3)) END AS units,
       CASE WHEN fmt = 'D8' AND regexp_full_match(d, '[0-9]{{8}}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE)
            WHEN fmt = 'RD8' AND len(string_split(d, '-')) = 2 AND regexp_full_match(string_split(d, '-')[1], '[0-9]{{8}}')
              THEN CAST(try_strptime(string_split(d, '-')[1], '%Y%m%d') AS DATE) END AS service_from,
       CASE WHEN fmt = 'D8' AND regexp_full_match(d, '[0-9]{{8}}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE)
            WHEN fmt = 'RD8' AND len(string_split(d, '-')) = 2 AND regexp_full_match(string_split(d, '-')[2], '[0-9]{{8}}')
              THEN CAST(try_strptime(string_split(d, '-')[2], '%Y%m%d') AS DATE) END AS service_to
FROM v
"""

CLAIM_TOTALS_BY_SENDER_DAY_SQL = f"""
WITH l AS ({EDI_LOOPS_SQL}),
clm AS (SELECT file_name, claim_no, txn_no, group_no, nullif(el[3], '') AS amt FROM l WHERE tag = 'CLM' AND counted),
gs AS (SELECT file_name, group_no, nullif(el[3], '') AS sender FROM l WHERE tag = 'GS'),
bht AS (SELECT file_name, txn_no, nullif(arg_min(el, seg_no)[5], '') AS d FROM l
        WHERE tag = 'BHT' AND el[2] = '0019' AND txn_no > 0 GROUP BY ALL),
v AS (SELECT sender, CASE WHEN regexp_full_match(d, '[0-9]{{8}}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END AS day,
             CASE WHEN regexp_full_match(amt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(amt AS DECIMAL(18, 2)) END AS a
      FROM clm LEFT JOIN gs USING (file_name, group_no) LEFT JOIN bht USING (file_name, txn_no))
SELECT sender, day, count(*) AS n_claims, CAST(sum(a) AS DECIMAL(18, 2)) AS total_amount,
       count(*) FILTER (WHERE a IS NULL) AS n_bad_amount
FROM v GROUP BY sender, day
"""

# Amounts as the payment summary reads them: digits, at most one point and a leading minus, rounded half up.
VALID_AMOUNT = "CASE WHEN regexp_full_match({0}, '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(CAST({0} AS DECIMAL(30, 6)), 2) END"

CLAIM_LINE_PAYMENT_SUMMARY_SQL = f"""
WITH l AS ({EDI_LOOPS_SQL}),
t AS (SELECT file_name, any_value(file_mtime) AS file_mtime FROM edi_lines GROUP BY file_name),
gs AS (SELECT file_name, group_no, nullif(el[3], '') AS sender FROM l WHERE tag = 'GS'),
bht AS (SELECT file_name, txn_no, arg_min(el, seg_no)[5] AS day FROM l
        WHERE tag = 'BHT' AND el[2] = '0019' AND txn_no > 0 GROUP BY ALL),
c AS (SELECT l.file_name, l.claim_no, l.seg_no, sender, nullif(l.el[2], '') AS claim_id, l.el[3] AS billed, file_mtime,
             CAST(date_trunc('month', CASE WHEN regexp_full_match(day, '[0-9]{{8}}') THEN try_strptime(day, '%Y%m%d') END) AS DATE) AS month
      FROM l JOIN t USING (file_name) LEFT JOIN gs USING (file_name, group_no) LEFT JOIN bht USING (file_name, txn_no)
      WHERE l.tag = 'CLM' AND l.counted),
k AS (SELECT * FROM c QUALIFY claim_id IS NULL OR row_number() OVER (
        PARTITION BY sender, claim_id ORDER BY file_mtime DESC, file_name DESC, seg_no DESC) = 1),
m AS (SELECT k.*, {VALID_AMOUNT.format("billed")} AS b, {VALID_AMOUNT.format("moa02")} AS p
      FROM k JOIN ({CLAIM_ADJUDICATION_SQL}) USING (file_name, claim_no)),
a AS (SELECT sender, month, adj_group, CAST(coalesce(sum({VALID_AMOUNT.format("adj_amount")}), 0) AS DECIMAL(18, 2)) AS amount
      FROM ({LINE_ADJUSTMENTS_SQL}) JOIN (SELECT file_name, line_no, claim_no FROM ({EDI_LINE_FACTS_SQL})) USING (file_name, line_no)
      JOIN k USING (file_name, claim_no) GROUP BY ALL),
g AS (SELECT sender, month, list((adj_group, amount) ORDER BY adj_group NULLS FIRST) AS adjustments FROM a GROUP BY ALL)
SELECT m.sender, m.month, count(*) AS n_claims, CAST(coalesce(sum(b), 0) AS DECIMAL(18, 2)) AS billed_amount,
       count(p) AS n_payable, CAST(coalesce(sum(p), 0) AS DECIMAL(18, 2)) AS payable_amount,
       coalesce(any_value(adjustments), []) AS adjustments
FROM m LEFT JOIN g ON m.sender IS NOT DISTINCT FROM g.sender AND m.month IS NOT DISTINCT FROM g.month
GROUP BY m.sender, m.month
"""

RESOLVE_TRIGGERS_SQL = """
WITH p AS (SELECT param_file, submitted_at, params_json AS j FROM run_params
           WHERE json_valid(params_json) AND json_type(params_json) = 'OBJECT'),
r AS (SELECT json_extract_string(j, '$.feed_id') AS feed, json_extract_string(j, '$.input_file_name') AS name,
             arg_min(struct_pack(d := json_extract_string(j, '$.trig_delim'), pos := json_extract_string(j, '$.trig_dat_pos'),
                                 root := json_extract_string(j, '$.input_file_path')), (submitted_at, param_file)) AS run
      FROM p GROUP BY ALL),
t AS (SELECT file_name AS trigger_file, line_no, regexp_replace(any_value(line), '\r$', '') AS line
      FROM trigger_lines GROUP BY file_name, line_no),
n AS (SELECT t.*, split_part(trigger_file, '/', 3) AS feed, regexp_extract(trigger_file, '([^/]*)/*$', 1) AS name FROM t
      WHERE line <> ''),
d AS (SELECT trigger_file, line_no,
             CASE WHEN run IS NOT NULL AND TRY_CAST(run.pos AS INTEGER) >= 1
                  THEN string_split(line, run.d)[TRY_CAST(run.pos AS INTEGER)] END AS data_name, run.root AS root
      FROM n LEFT JOIN r USING (feed, name)),
files AS (SELECT DISTINCT file_name FROM feed_lines UNION SELECT DISTINCT file_name FROM xml_lines)
SELECT trigger_file, line_no, data_name, root || data_name || '/' || data_name AS data_file,
       (root || data_name || '/' || data_name) IN (SELECT file_name FROM files) AS landed
FROM d
"""

DECIMAL_RE = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"

FILE_PROFILE_SQL = f"""
WITH f AS (SELECT file_name, count(DISTINCT line_no) AS n_lines, any_value(file_mtime) AS file_mtime
           FROM edi_lines GROUP BY file_name),
c AS (SELECT file_name, count(*) AS n_segments, count(*) FILTER (WHERE tag = 'ISA') AS n_interchanges,
             count(*) FILTER (WHERE tag = 'GS') AS n_groups, count(*) FILTER (WHERE tag = 'ST') AS n_transactions,
             count(*) FILTER (WHERE tag = 'CLM' AND counted) AS n_claims,
             count(*) FILTER (WHERE tag = 'LX' AND counted) AS n_service_lines
      FROM ({EDI_LOOPS_SQL}) GROUP BY file_name)
SELECT file_name, n_lines, coalesce(n_segments, 0) AS n_segments, coalesce(n_interchanges, 0) AS n_interchanges,
       coalesce(n_groups, 0) AS n_groups, coalesce(n_transactions, 0) AS n_transactions,
       coalesce(n_claims, 0) AS n_claims, coalesce(n_service_lines, 0) AS n_service_lines, file_mtime
FROM f LEFT JOIN c USING (file_name)
"""

LEVELS_WITHOUT_CLAIMS_SQL = f"""
WITH l AS ({EDI_LOOPS_SQL}),
c AS (SELECT file_name, hl_no, count(*) FILTER (WHERE tag = 'CLM') AS n FROM l GROUP BY ALL)
SELECT file_name, hl_no, nullif(el[2], '') AS hl01, nullif(el[3], '') AS hl02, nullif(el[4], '') AS hl03,
       nullif(el[5], '') AS hl04
FROM l JOIN c USING (file_name, hl_no)
WHERE tag = 'HL' AND counted AND n = 0 AND el[4] IN ('22', '23')
"""

CLAIM_DIAGNOSES_SQL = f"""
WITH hi AS (SELECT file_name, claim_no, el,
                   CAST(row_number() OVER (PARTITION BY file_name, claim_no ORDER BY seg_no) AS INTEGER) AS hi_seq
            FROM ({EDI_LOOPS_SQL}) WHERE tag = 'HI' AND counted AND in_claim AND NOT in_line),
p AS (SELECT file_name, claim_no, hi_seq, CAST(k AS INTEGER) AS position, el[k + 1] AS v FROM hi, range(1, 13) AS r(k))
SELECT file_name, claim_no, hi_seq, position, split_part(v, ':', 1) AS qualifier,
       CASE WHEN strpos(v, ':') > 0 THEN substr(v, strpos(v, ':') + 1) END AS code,
       hi_seq = 1 AND position = 1 AS principal
FROM p WHERE v IS NOT NULL AND v <> ''
"""

DIAGNOSIS_FREQUENCY_SQL = f"""
SELECT qualifier, code, count(DISTINCT (file_name, claim_no)) AS n_claims,
       count(*) FILTER (WHERE principal) AS n_principal, count(*) AS n_mentions
FROM ({CLAIM_DIAGNOSES_SQL}) GROUP BY qualifier, code
"""

REMARK_CODE_COUNTS_SQL = f"""
WITH l AS ({EDI_LOOPS_SQL}),
moa AS (SELECT file_name, claim_no, arg_min(el, seg_no) AS m FROM l
        WHERE tag = 'MOA' AND counted AND in_claim AND NOT in_line GROUP BY ALL),
s AS (SELECT file_name, claim_no, unnest(m[4:8]) AS remark_code FROM moa)
SELECT remark_code, count(DISTINCT (file_name, claim_no)) AS n_claims, count(*) AS n_slots
FROM s WHERE remark_code <> '' GROUP BY remark_code
"""

PROCEDURE_SUMMARY_SQL = f"""
WITH t AS ({TYPED_CLAIM_LINES_SQL}), f AS ({EDI_LINE_FACTS_SQL})
SELECT procedure, count(*) AS n_lines, count(DISTINCT (f.file_name, f.claim_no)) AS n_claims,
       CAST(sum(charge) AS DECIMAL(18, 2)) AS total_charge, CAST(sum(units) AS DECIMAL(18, 3)) AS total_units
FROM t JOIN f USING (file_name, line_no) GROUP BY procedure
"""

ADJUSTMENT_TOTALS_BY_REASON_SQL = f"""
SELECT adj_group, adj_reason, count(*) AS n_triples, count(DISTINCT (file_name, line_no)) AS n_lines,
       CAST(sum(CASE WHEN regexp_full_match(adj_amount, '{{DECIMAL_RE}}') THEN TRY_CAST(adj_amount AS DECIMAL(18, 2)) END)
            AS DECIMAL(18, 2)) AS total_amount
FROM ({LINE_ADJUSTMENTS_SQL}) GROUP BY adj_group, adj_reason
""".replace("{DECIMAL_RE}", DECIMAL_RE)

SPLIT_LINES_BY_ADJUSTMENT_SQL = f"""
WITH f AS ({EDI_LINE_FACTS_SQL}),
c AS (SELECT file_name, line_no, count(*) AS n FROM ({EDI_LOOPS_SQL}) WHERE tag = 'CAS' AND counted AND in_line GROUP BY ALL)
SELECT file_name, line_no, CASE WHEN coalesce(n, 0) > 0 THEN 'with_cas' ELSE 'without_cas' END AS route,
       CAST(coalesce(n, 0) AS INTEGER) AS n_cas
FROM f LEFT JOIN c USING (file_name, line_no)
"""

ATTACH_GROUP_HEADER_SQL = f"""
SELECT file_name, line_no, nullif(gs_el[3], '') AS gs02, nullif(gs_el[4], '') AS gs03, nullif(gs_el[7], '') AS gs06
FROM ({EDI_LINE_FACTS_SQL})
"""

JOIN_ADJUSTMENTS_SQL = f"""
SELECT c.file_name, c.line_no, c.claim_id, c.lx01, c.sv101, c.sv102, a.triple_no, a.adj_group, a.adj_reason, a.adj_amount
FROM ({CLAIM_LINES_SQL}) c LEFT JOIN ({LINE_ADJUSTMENTS_SQL}) a USING (file_name, line_no)
"""

DISTINCT_CLAIM_LINES_SQL = f"""
SELECT DISTINCT st02, bht03, claim_id, claim_amount, hi01, moa01, moa02, remark_code, lx01, sv101, sv102, sv103, sv104
FROM ({CLAIM_LINES_SQL}) JOIN ({LINE_REMARKS_SQL}) USING (file_name, line_no)
"""

LATE_INTERCHANGES_SQL = f"""
WITH g AS (SELECT file_name, group_no, CASE WHEN regexp_full_match(el[5], '[0-9]{{{{8}}}}')
                                            THEN CAST(try_strptime(el[5], '%Y%m%d') AS DATE) END AS gs04
           FROM ({EDI_LOOPS_SQL}) WHERE tag = 'GS' AND el[2] = 'HC'),
f AS (SELECT file_name, any_value(file_mtime) AS file_mtime FROM edi_lines GROUP BY file_name)
SELECT file_name, group_no, gs04, file_mtime, CAST(CAST(file_mtime AS DATE) - gs04 AS INTEGER) AS days_late
FROM g JOIN f USING (file_name) WHERE gs04 IS NOT NULL AND CAST(file_mtime AS DATE) - gs04 > 7
""".replace("{{8}}", "{8}")

RESENT_CLAIMS_SQL = f"""
WITH l AS ({EDI_LOOPS_SQL}),
clm AS (SELECT file_name, claim_no, group_no, seg_no, el FROM l WHERE tag = 'CLM' AND counted),
gs AS (SELECT file_name, group_no, nullif(el[3], '') AS sender FROM l WHERE tag = 'GS'),
f AS (SELECT file_name, any_value(file_mtime) AS file_mtime FROM edi_lines GROUP BY file_name),
o AS (SELECT sender, nullif(clm.el[2], '') AS claim_id, clm.file_name, file_mtime, clm.seg_no,
             coalesce(clm.el[3], '') AS amount
      FROM clm LEFT JOIN gs USING (file_name, group_no) LEFT JOIN f USING (file_name))
SELECT sender, claim_id, count(*) AS n_occurrences, count(DISTINCT file_name) AS n_files,
       arg_min(file_name, (file_mtime, file_name, seg_no)) AS first_file,
       arg_max(file_name, (file_mtime, file_name, seg_no)) AS last_file, min(amount) = max(amount) AS same_amount
FROM o GROUP BY sender, claim_id HAVING count(*) > 1
"""

UNTRIGGERED_DATA_FILES_SQL = f"""
WITH files AS (SELECT file_name, count(DISTINCT line_no) AS n_lines, any_value(file_mtime) AS file_mtime
               FROM (SELECT file_name, line_no, file_mtime FROM feed_lines UNION ALL
                     SELECT file_name, line_no, file_mtime FROM xml_lines) GROUP BY file_name)
SELECT file_name, split_part(file_name, '/', 3) AS feed, n_lines, file_mtime FROM files
WHERE file_name NOT IN (SELECT data_file FROM ({RESOLVE_TRIGGERS_SQL}) WHERE data_file IS NOT NULL)
"""

TOP_DUPLICATED_KEYS_SQL = f"""
SELECT feed, CAST(rk AS INTEGER) AS rank, key, n_records FROM (
  SELECT feed, key, n_records, row_number() OVER (PARTITION BY feed ORDER BY n_records DESC, key) AS rk
  FROM (SELECT feed, key, count(*) AS n_records FROM ({FEED_KEYS_SQL}) WHERE key IS NOT NULL GROUP BY feed, key))
WHERE rk <= 10
"""

SORT_UNIQUE_BY_KEY_SQL = f"""
WITH s AS (SELECT * FROM ({DEDUPE_DELIMITED_FEED_SQL}) WHERE NOT is_duplicate)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY CAST(array_to_string(key, '_') AS BLOB), line_no)
         AS position, line_no, record
FROM s
"""

# Trigger lines with the reason they resolve to no landed file, and the lag of those that do.
TRIGGER_DETAIL_SQL = RESOLVE_TRIGGERS_SQL.replace(
    """SELECT trigger_file, line_no, data_name, root || data_name || '/' || data_name AS data_file,""",
    """SELECT trigger_file, line_no, data_name, root, has_run, root || data_name || '/' || data_name AS data_file,""",
).replace(
    """             CASE WHEN run IS NOT NULL AND TRY_CAST(run.pos AS INTEGER) >= 1""",
    """             run IS NOT NULL AS has_run,
             CASE WHEN run IS NOT NULL AND TRY_CAST(run.pos AS INTEGER) >= 1""",
)

UNMATCHED_TRIGGERS_SQL = f"""
WITH d AS ({TRIGGER_DETAIL_SQL}),
t AS (SELECT file_name, any_value(file_mtime) AS trigger_mtime FROM trigger_lines GROUP BY file_name)
SELECT trigger_file, line_no, data_file,
       CASE WHEN NOT has_run THEN 'no_run' WHEN data_name IS NULL THEN 'no_field' ELSE 'not_landed' END AS reason,
       trigger_mtime
FROM d JOIN t ON d.trigger_file = t.file_name WHERE NOT coalesce(landed, false)
"""

TRIGGER_LATENESS_SQL = f"""
WITH d AS ({TRIGGER_DETAIL_SQL}),
t AS (SELECT file_name, any_value(file_mtime) AS tm FROM trigger_lines GROUP BY file_name),
f AS (SELECT file_name, any_value(file_mtime) AS fm FROM
        (SELECT file_name, file_mtime FROM feed_lines UNION ALL SELECT file_name, file_mtime FROM xml_lines) GROUP BY file_name)
SELECT trigger_file, line_no, data_file, CAST(trunc(epoch(tm - fm) / 60) AS BIGINT) AS lag_minutes
FROM d JOIN t ON d.trigger_file = t.file_name JOIN f ON d.data_file = f.file_name
"""

ORACLE_SQL: dict[str, str] = {
    "claim_line_payment_summary": CLAIM_LINE_PAYMENT_SUMMARY_SQL,
    "file_profile": FILE_PROFILE_SQL,
    "levels_without_claims": LEVELS_WITHOUT_CLAIMS_SQL,
    "claim_diagnoses": CLAIM_DIAGNOSES_SQL,
    "diagnosis_frequency": DIAGNOSIS_FREQUENCY_SQL,
    "remark_code_counts": REMARK_CODE_COUNTS_SQL,
    "procedure_summary": PROCEDURE_SUMMARY_SQL,
    "adjustment_totals_by_reason": ADJUSTMENT_TOTALS_BY_REASON_SQL,
    "split_lines_by_adjustment": SPLIT_LINES_BY_ADJUSTMENT_SQL,
    "attach_group_header": ATTACH_GROUP_HEADER_SQL,
    "join_adjustments": JOIN_ADJUSTMENTS_SQL,
    "distinct_claim_lines": DISTINCT_CLAIM_LINES_SQL,
    "late_interchanges": LATE_INTERCHANGES_SQL,
    "resent_claims": RESENT_CLAIMS_SQL,
    "top_duplicated_keys": TOP_DUPLICATED_KEYS_SQL,
    "validate_edi_envelopes": VALIDATE_EDI_ENVELOPES_SQL,
    "assemble_transactions": ASSEMBLE_TRANSACTIONS_SQL,
    "carry_headers": CARRY_HEADERS_SQL,
    "line_cas_segments": LINE_CAS_SEGMENTS_SQL,
    "line_adjustments": LINE_ADJUSTMENTS_SQL,
    "typed_claim_lines": TYPED_CLAIM_LINES_SQL,
    "claim_totals_by_sender_day": CLAIM_TOTALS_BY_SENDER_DAY_SQL,
    "assign_loops": ASSIGN_LOOPS_SQL,
    "group_headers": GROUP_HEADERS_SQL,
    "claim_lines": CLAIM_LINES_SQL,
    "line_remarks": LINE_REMARKS_SQL,
    "clm_segment_fields": CLM_SEGMENT_FIELDS_SQL,
    "claim_adjudication": CLAIM_ADJUDICATION_SQL,
    "orphan_claim_adjustments": ORPHAN_CLAIM_ADJUSTMENTS_SQL,
    "read_feed_records": READ_FEED_RECORDS_SQL,
    "key_by_positions": KEY_BY_POSITIONS_SQL,
    "dedupe_joined_key": DEDUPE_JOINED_KEY_SQL,
    "mark_duplicates": MARK_DUPLICATES_SQL,
    "unique_records": UNIQUE_RECORDS_SQL,
    "duplicate_records": DUPLICATE_RECORDS_SQL,
    "conflicting_duplicates": CONFLICTING_DUPLICATES_SQL,
    "read_edi_segments": READ_EDI_SEGMENTS_SQL,
    "scrub_claim_text": SCRUB_CLAIM_TEXT_SQL,
    "segment_tag_profile": SEGMENT_TAG_PROFILE_SQL,
    "repeated_control_numbers": REPEATED_CONTROL_NUMBERS_SQL,
}
