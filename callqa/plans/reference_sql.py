"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a stand-alone query over the stored tables registered as
views under their own names.  The test suite runs them in DuckDB and compares
the results with the Spark jobs, so every rule is written twice, in two
engines.  Shared pieces are common table expressions composed below.
"""

RUN_TS = "TIMESTAMP '2024-10-15 00:00:00'"

# Tenants once per case-folded name.
ACCOUNTS_CTE = """
accounts AS (
    SELECT lower(accountname) AS account_key,
           arg_min(account_id, accountname) AS account_id,
           min(accountname) AS account_name,
           arg_min(is_enabled, accountname) AS is_enabled
    FROM tenants GROUP BY lower(accountname)
)"""

# One row per distinct JSON transcript path, classified.
PARSED_CTES = ACCOUNTS_CTE + """,
tfiles AS (
    SELECT DISTINCT ON (path) path, content,
           CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS b
    FROM transcript_docs
    WHERE contains(string_split(path, '/')[-1], '.json')
),
tjson AS (
    SELECT path, b, string_split(path, '/') AS segs,
           CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' ELSE false END AS is_obj
    FROM tfiles
),
tkeys AS (
    SELECT path, is_obj,
           replace(list_filter(segs, lambda s: length(s) > 30)[1], '-', '') AS batch_id,
           split_part(segs[-1], '.', 1) AS audio_id,
           lower(segs[1]) AS folder,
           CASE WHEN is_obj THEN list_contains(json_keys(b), 'combinedRecognizedPhrases') ELSE false END AS has_root,
           CASE WHEN is_obj THEN json_transform(json_extract(b, '$.combinedRecognizedPhrases'),
                '[{"channel":"INTEGER","display":"VARCHAR"}]') END AS phrases,
           CASE WHEN is_obj THEN json_extract_string(b, '$.details') END AS det
    FROM tjson
),
tchan AS (
    SELECT k.*, a.account_name,
           coalesce(len(list_filter(phrases, lambda p: p.channel = 0)) > 0, false) AS has0,
           coalesce(len(list_filter(phrases, lambda p: p.channel = 1)) > 0, false) AS has1,
           nullif(list_filter(phrases, lambda p: p.channel = 0)[1].display, '') AS c0,
           nullif(list_filter(phrases, lambda p: p.channel = 1)[1].display, '') AS c1
    FROM tkeys k LEFT JOIN accounts a ON a.account_key = k.folder
),
trule AS (
    SELECT *,
        CASE WHEN NOT is_obj THEN 0
             WHEN batch_id IS NULL THEN 1
             WHEN account_name IS NULL THEN 2
             WHEN NOT has_root THEN 3
             WHEN NOT has1 THEN 4
             WHEN c1 IS NULL THEN 5
             WHEN NOT has0 THEN 6
             WHEN c0 IS NULL THEN 7
             WHEN contains(lower(c0), 'windows, the license got expired.') THEN 8
        END AS rule
    FROM tchan
),
parsed AS (
    SELECT path,
           account_name || '_' || batch_id || '_' || audio_id AS script_guid,
           account_name, batch_id, audio_id,
           c0 AS customer_text,
           CASE WHEN rule = 8 THEN NULL ELSE c1 END AS agent_text,
           contains(lower(c0), 'unauthenticated') AS is_unauthenticated,
           rule IS NOT NULL AS is_error,
           CASE rule WHEN 0 THEN 'Json is not in expected format'
                     WHEN 1 THEN 'Batch id not found'
                     WHEN 2 THEN 'Account not found'
                     WHEN 3 THEN det
                     WHEN 4 THEN 'Agent transcript not found'
                     WHEN 5 THEN 'Json is not in expected format'
                     WHEN 6 THEN 'Customer transcript not found'
                     WHEN 7 THEN 'Json is not in expected format'
                     WHEN 8 THEN 'windows, the license got expired.' END AS details
    FROM trule
)"""

PARSED_TRANSCRIPTS = "WITH " + PARSED_CTES + "\nSELECT * FROM parsed"

EXTRACTED_CALLS = "WITH " + PARSED_CTES + f""",
fresh AS (
    SELECT * FROM parsed
    WHERE script_guid IS NOT NULL
      AND script_guid NOT IN (SELECT script_guid FROM stored_scripts WHERE script_guid IS NOT NULL)
),
firsts AS (SELECT DISTINCT ON (script_guid) * FROM fresh ORDER BY script_guid, path)
SELECT script_guid, account_name, batch_id, audio_id, customer_text, agent_text,
       is_unauthenticated, is_error, details,
       {RUN_TS} AS created_at, strftime({RUN_TS}, '%Y%m') AS month,
       false AS pii_scrubbed, false AS is_audio_archived, false AS is_transcript_archived, false AS is_qa_completed
FROM firsts"""

# Legacy scripts table typed, one row per key.
TYPED_CALLS_CTE = """
typed_calls AS (
    SELECT script_guid,
           CASE WHEN regexp_matches(script_guid, '^(.*?)_([0-9a-fA-F]{32})_(.*)$')
                THEN regexp_extract(script_guid, '^(.*?)_([0-9a-fA-F]{32})_(.*)$', 1) END AS account_name,
           CASE WHEN regexp_matches(script_guid, '^(.*?)_([0-9a-fA-F]{32})_(.*)$')
                THEN regexp_extract(script_guid, '^(.*?)_([0-9a-fA-F]{32})_(.*)$', 2) END AS batch_id,
           CASE WHEN regexp_matches(script_guid, '^(.*?)_([0-9a-fA-F]{32})_(.*)$')
                THEN regexp_extract(script_guid, '^(.*?)_([0-9a-fA-F]{32})_(.*)$', 3) END AS audio_id,
           nullif(script_agent, 'NA') AS agent_text,
           nullif(script_customer, 'NA') AS customer_text,
           CASE iserrorscript WHEN 'True' THEN true WHEN 'False' THEN false END AS is_error,
           CASE isunauthenticated WHEN 'True' THEN true WHEN 'False' THEN false END AS is_unauthenticated,
           CASE pii_scrubbed WHEN 'True' THEN true WHEN 'False' THEN false END AS pii_scrubbed,
           CASE isaudioarchived WHEN 'True' THEN true WHEN 'False' THEN false END AS is_audio_archived,
           nullif(details, 'NA') AS details,
           try_strptime(script_creationdate, '%Y-%m-%d %H:%M:%S') AS created_at,
           CASE WHEN regexp_matches(month, '^[0-9]{6}$') THEN substr(month, 3, 4) || substr(month, 1, 2) END AS month
    FROM (
        SELECT DISTINCT ON (script_guid) *
        FROM stored_scripts
        ORDER BY script_guid,
                 try_strptime(script_creationdate, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST,
                 script_agent DESC NULLS LAST, script_customer DESC NULLS LAST, details DESC NULLS LAST,
                 iserrorscript DESC NULLS LAST, isunauthenticated DESC NULLS LAST, pii_scrubbed DESC NULLS LAST,
                 isaudioarchived DESC NULLS LAST, month DESC NULLS LAST, script_creationdate DESC NULLS LAST
    )
)"""

MIGRATED_STORED_SCRIPTS = "WITH " + TYPED_CALLS_CTE + "\nSELECT * FROM typed_calls"

# The recogniser as one ordered alternation (RE2 is leftmost-first like Java).
RECOGNIZER = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|https?://[^\s]+|[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9]+"
)


def placeholder(x: str) -> str:
    """DuckDB expression: ``<TYPE>`` for the finding text ``x``."""
    return (
        f"'<' || CASE WHEN regexp_matches({x}, '^https?://') THEN 'URL' WHEN contains({x}, '@') THEN 'EMAIL_ADDRESS' "
        f"WHEN contains({x}, '.') THEN 'IP_ADDRESS' ELSE 'NUMBER' END || '>'"
    )


def redacted(col: str) -> str:
    """DuckDB expression: ``col`` with each finding replaced by its placeholder."""
    m = f"regexp_extract_all({col}, '{RECOGNIZER}')"
    g = f"regexp_split_to_array({col}, '{RECOGNIZER}')"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE {g}[1] || array_to_string("
        f"list_transform(range(1, len({m}) + 1), lambda i: {placeholder(m + '[i]')} || {g}[i + 1]), '') END"
    )


def finding_types(col: str) -> str:
    m = f"coalesce(regexp_extract_all({col}, '{RECOGNIZER}'), [])"
    return (
        f"list_transform({m}, lambda x: CASE WHEN regexp_matches(x, '^https?://') THEN 'URL' "
        "WHEN contains(x, '@') THEN 'EMAIL_ADDRESS' WHEN contains(x, '.') THEN 'IP_ADDRESS' ELSE 'NUMBER' END)"
    )


SCRUBBED_CALLS = "WITH " + TYPED_CALLS_CTE + f"""
SELECT script_guid,
       {redacted('agent_text')} AS agent_text,
       {redacted('customer_text')} AS customer_text,
       agent_text IS NOT NULL AS is_agent_scrubbed,
       customer_text IS NOT NULL AS is_customer_scrubbed,
       is_unauthenticated,
       {RUN_TS} AS scrubbed_at,
       false AS is_qa_completed
FROM typed_calls
WHERE is_error = false AND coalesce(pii_scrubbed, false) = false"""

REDACTED_DOCUMENTS = f"""
SELECT doc_id, {redacted('text')} AS text_redacted,
       CAST(coalesce(len(regexp_extract_all(text, '{RECOGNIZER}')), 0) AS INTEGER) AS n_findings
FROM documents"""


def text_bool(col: str) -> str:
    """DuckDB spelling of Spark's string-to-boolean cast."""
    return (
        f"CASE WHEN lower(trim({col})) IN ('true', 't', 'yes', 'y', '1') THEN true "
        f"WHEN lower(trim({col})) IN ('false', 'f', 'no', 'n', '0') THEN false END"
    )


def checklist_text(col: str) -> str:
    return f"lower(replace(replace(replace({col}, '/', '(or)'), '.', ''), '…', ''))"


def prompt_keys(col: str) -> str:
    """Sorted distinct lower-cased, trimmed keys of a prompt text read strictly as a JSON object."""
    w = f"('{{' || replace(replace({col}, '{{', ''), '}}', '') || '}}')"
    return (
        f"CASE WHEN regexp_matches({w}, ',\\s*}}\\s*$') THEN NULL "
        f"WHEN json_valid({w}) THEN CASE WHEN json_type({w}) = 'OBJECT' THEN "
        f"list_sort(list_distinct(list_transform(json_keys({w}), lambda k: lower(trim(k))))) END END"
    )


def json_object_size(col: str) -> str:
    return f"CASE WHEN json_valid({col}) THEN CASE WHEN json_type({col}) = 'OBJECT' THEN len(json_keys({col})) END END"


def prompt_id(col: str, key: str) -> str:
    return (
        f"coalesce(TRY_CAST(nullif(CASE WHEN json_valid({col}) THEN json_extract_string({col}, '$.{key}') END, '')"
        " AS INTEGER), 0)"
    )


# One quoted key and its quoted (or numeric) value in a dictionary literal.
_Q = "(?:'[^']*'|\"[^\"]*\")"
PAIR = _Q + r"\s*:\s*(?:" + _Q + r"|-?[0-9]+(?:\.[0-9]+)?)"
DICT = r"^\s*\{\s*(?:" + PAIR + r"(?:\s*,\s*" + PAIR + r")*)?\s*\}\s*$"


def unquote(x: str) -> str:
    return f"CASE WHEN starts_with({x}, '''') OR starts_with({x}, '\"') THEN substr({x}, 2, length({x}) - 2) ELSE {x} END"


def dict_value(col: str, word: str) -> str:
    """Value of the last key containing ``word`` (any case) in a dictionary literal, trimmed; '' if none."""
    pairs = f"regexp_extract_all({col}, '{PAIR.replace(chr(39), chr(39) * 2)}')"
    key = "regexp_extract(p, '^(" + _Q.replace("'", "''") + ")', 1)"
    val = "regexp_extract(p, ':\\s*(.*)$', 1)"
    hits = f"list_filter({pairs}, lambda p: contains(lower({unquote(key)}), '{word}'))"
    last = f"list_transform({hits}, lambda p: trim({unquote(val)}))[-1]"
    return f"CASE WHEN regexp_matches(coalesce({col}, ''), '{DICT.replace(chr(39), chr(39) * 2)}') THEN coalesce({last}, '') ELSE '' END"


ANSWER_ROWS_CTE = f"""
answers AS (
    SELECT DISTINCT script_guid, account_name, prompts_id_json, prompts_result, received_at FROM model_answers
),
answer_rows AS (
    SELECT *,
           {prompt_id('prompts_id_json', 'agent_prompts_id')} AS agent_prompts_id,
           {prompt_id('prompts_id_json', 'customer_prompts_id')} AS customer_prompts_id,
           coalesce({json_object_size('prompts_id_json')} > 0, false)
               AND coalesce({json_object_size('prompts_result')} > 0, false) AS payload_ok
    FROM answers
)"""


def verdict_rows(source: str) -> str:
    """Rows of ``source`` exploded per prompts_result key with tag, status and summary."""
    return f"""
    SELECT s.*, lower(trim(k)) AS tag,
           CASE WHEN k IS NOT NULL THEN {dict_value('r', 'status')} END AS status,
           CASE WHEN k IS NOT NULL THEN {dict_value('r', 'summary')} END AS summary
    FROM (
        SELECT x.*, k,
               CASE WHEN k IS NOT NULL THEN json_extract_string(json_extract(x.prompts_result, '$."' || k || '"'), '$.result') END AS r
        FROM (SELECT *, unnest(CASE WHEN payload_ok THEN json_keys(prompts_result) ELSE [NULL] END) AS k FROM {source}) x
    ) s"""


PARSED_MODEL_ANSWERS = "WITH " + ANSWER_ROWS_CTE + f"""
SELECT script_guid, account_name, received_at, agent_prompts_id, customer_prompts_id, payload_ok, tag, status, summary
FROM ({verdict_rows('answer_rows')})"""

VERDICT_CTES = ACCOUNTS_CTE + "," + ANSWER_ROWS_CTE + f""",
latest AS (
    SELECT DISTINCT ON (r.script_guid, a.account_id, r.agent_prompts_id, r.customer_prompts_id) r.*, a.account_id
    FROM answer_rows r LEFT JOIN accounts a ON a.account_key = lower(r.account_name)
    WHERE r.payload_ok
    ORDER BY r.script_guid, a.account_id, r.agent_prompts_id, r.customer_prompts_id,
             r.received_at DESC, r.prompts_result DESC
),
cand AS ({verdict_rows('latest')}),
tag_ids AS (SELECT evaluationtag_name AS tag, min(evaluationtag_id) AS evaluation_tag_id FROM evaluation_tags GROUP BY 1),
scen AS (
    SELECT DISTINCT ON (account_id, lower(trim(evaluation_tag)))
           account_id, lower(trim(evaluation_tag)) AS tag, audit_scenario_id, lower(verificationtype) AS verification_type
    FROM checklist_rows WHERE audit_scenario_id IS NOT NULL
    ORDER BY account_id, lower(trim(evaluation_tag)), audit_scenario_id, sheet_file, sheet_row
),
pkeys AS (
    SELECT prompts_id, account_id, lower(verification_group) AS verification_group, isenable,
           {prompt_keys('prompts')} AS keys
    FROM prompt_store
),
enriched AS (
    SELECT c.*, t.evaluation_tag_id, s.audit_scenario_id, s.verification_type
    FROM cand c LEFT JOIN tag_ids t ON t.tag = c.tag
    LEFT JOIN scen s ON s.account_id = c.account_id AND s.tag = c.tag
),
hits AS (
    SELECT e.*, p.prompts_id
    FROM enriched e JOIN pkeys p
      ON p.prompts_id IN (e.agent_prompts_id, e.customer_prompts_id)
     AND p.verification_group = lower(e.verification_type)
     AND list_contains(p.keys, e.tag)
    WHERE e.account_id IS NOT NULL AND e.evaluation_tag_id IS NOT NULL AND e.audit_scenario_id IS NOT NULL
),
verdicts AS (
    SELECT DISTINCT ON (script_guid, tag, prompts_id)
           script_guid, account_id, tag AS evaluation_tag, evaluation_tag_id, audit_scenario_id, prompts_id,
           verification_type, status AS result_status, summary AS result_summary, received_at
    FROM hits
    ORDER BY script_guid, tag, prompts_id, received_at DESC, status DESC, summary DESC, account_id DESC
)"""

STORED_VERDICTS = "WITH " + VERDICT_CTES + "\nSELECT * FROM verdicts"

UNMATCHED_VERDICTS = "WITH " + VERDICT_CTES + """
SELECT DISTINCT script_guid, tag, received_at,
       CASE WHEN account_id IS NULL THEN 'unknown_account'
            WHEN evaluation_tag_id IS NULL THEN 'unregistered_tag'
            WHEN audit_scenario_id IS NULL THEN 'no_scenario'
            ELSE 'no_prompt' END AS reason
FROM enriched e
WHERE NOT EXISTS (
    SELECT 1 FROM hits h
    WHERE h.script_guid = e.script_guid AND h.account_id IS NOT DISTINCT FROM e.account_id
      AND h.agent_prompts_id = e.agent_prompts_id AND h.customer_prompts_id = e.customer_prompts_id
      AND h.tag IS NOT DISTINCT FROM e.tag AND h.received_at = e.received_at
)"""

BUSINESS = (
    "script_guid, accountname, evaluationtag, isunauthenticatedscript, is_unauth_eval_tag, category, source, "
    "criticality, question, criteria, verificationtype, resultstatus, resultsummary"
)
_REST_ORDER = (
    "accountname NULLS FIRST, isunauthenticatedscript NULLS FIRST, is_unauth_eval_tag NULLS FIRST, category NULLS FIRST, "
    "source NULLS FIRST, criticality NULLS FIRST, question NULLS FIRST, criteria NULLS FIRST, "
    "verificationtype NULLS FIRST, resultstatus NULLS FIRST, resultsummary NULLS FIRST"
)

REPORT_CTES = VERDICT_CTES + "," + PARSED_CTES.replace(ACCOUNTS_CTE + ",", "", 1) + f""",
scen_by_id AS (
    SELECT DISTINCT ON (audit_scenario_id) audit_scenario_id, category, source, criticality,
           {checklist_text('question')} AS question, {checklist_text('criteria')} AS criteria,
           lower(verificationtype) AS verificationtype, {text_bool('is_unauth_eval_tag')} AS is_unauth_eval_tag
    FROM checklist_rows WHERE audit_scenario_id IS NOT NULL
    ORDER BY audit_scenario_id, sheet_file, sheet_row
),
call_flags AS (
    SELECT DISTINCT ON (script_guid) script_guid, is_unauthenticated
    FROM parsed WHERE script_guid IS NOT NULL ORDER BY script_guid, path
),
fresh AS (
    SELECT v.script_guid, t.accountname, lower(v.evaluation_tag) AS evaluationtag,
           CASE WHEN c.is_unauthenticated IS NULL THEN 'NA' WHEN c.is_unauthenticated THEN 'True' ELSE 'False' END
               AS isunauthenticatedscript,
           s.is_unauth_eval_tag, s.category, s.source, s.criticality, s.question, s.criteria, s.verificationtype,
           v.result_status AS resultstatus, v.result_summary AS resultsummary
    FROM verdicts v JOIN scen_by_id s ON s.audit_scenario_id = v.audit_scenario_id
    JOIN tenants t ON t.account_id = v.account_id
    JOIN call_flags c ON c.script_guid = v.script_guid
),
merged AS (
    SELECT {BUSINESS}, min(src) AS src FROM (
        SELECT {BUSINESS}, 0 AS src FROM report_history
        UNION ALL SELECT {BUSINESS}, 1 AS src FROM fresh
    ) GROUP BY ALL
),
flagged AS (
    SELECT *, first_value(isunauthenticatedscript) OVER (
        PARTITION BY script_guid ORDER BY src, evaluationtag NULLS FIRST, {_REST_ORDER}) AS first_flag
    FROM merged
),
report AS (
    SELECT row_number() OVER (ORDER BY script_guid NULLS FIRST, src, evaluationtag NULLS FIRST, {_REST_ORDER}) AS sl_no,
           {BUSINESS}, strftime({RUN_TS}, '%Y-%m-%d %H:%M:%S') AS executiondate
    FROM flagged
    WHERE CASE first_flag WHEN 'True' THEN is_unauth_eval_tag IS NOT DISTINCT FROM true
                          WHEN 'False' THEN is_unauth_eval_tag IS NOT DISTINCT FROM false ELSE true END
)"""

PUBLISHED_REPORT = "WITH " + REPORT_CTES + "\nSELECT * FROM report"

DEDUPED_REPORT_HISTORY = f"""
SELECT DISTINCT ON ({BUSINESS}) sl_no, {BUSINESS}, executiondate
FROM report_history ORDER BY {BUSINESS}, sl_no"""

INTEGRITY_VIOLATIONS = """
WITH pk AS (
    SELECT 'tenants' AS table_name, 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS value, count(*) AS n_rows FROM tenants GROUP BY 3
    UNION ALL SELECT 'stages', 'component_id', CAST(component_id AS VARCHAR), count(*) FROM stages GROUP BY 3
    UNION ALL SELECT 'evaluation_tags', 'evaluationtag_id', CAST(evaluationtag_id AS VARCHAR), count(*) FROM evaluation_tags GROUP BY 3
    UNION ALL SELECT 'prompt_store', 'prompts_id', CAST(prompts_id AS VARCHAR), count(*) FROM prompt_store GROUP BY 3
),
fk AS (
    SELECT 'stage_params' AS table_name, 'componentid' AS column_name, CAST(componentid AS VARCHAR) AS value, count(*) AS n_rows
    FROM stage_params WHERE componentid IS NOT NULL AND componentid NOT IN (SELECT component_id FROM stages WHERE component_id IS NOT NULL) GROUP BY 3
    UNION ALL SELECT 'stage_params', 'accountid', accountid, count(*) FROM stage_params
    WHERE accountid IS NOT NULL AND accountid NOT IN (SELECT account_id FROM tenants WHERE account_id IS NOT NULL) GROUP BY 3
    UNION ALL SELECT 'checklist_rows', 'account_id', account_id, count(*) FROM checklist_rows
    WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM tenants WHERE account_id IS NOT NULL) GROUP BY 3
    UNION ALL SELECT 'prompt_store', 'account_id', account_id, count(*) FROM prompt_store
    WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM tenants WHERE account_id IS NOT NULL) GROUP BY 3
)
SELECT table_name, column_name, 'pk_null' AS violation, value, n_rows FROM pk WHERE value IS NULL
UNION ALL SELECT table_name, column_name, 'pk_duplicate', value, n_rows FROM pk WHERE value IS NOT NULL AND n_rows > 1
UNION ALL SELECT table_name, column_name, 'fk_missing', value, n_rows FROM fk"""

AUDIO_ARCHIVE_PLAN = """
WITH pending AS (
    SELECT DISTINCT regexp_extract(script_guid, '^(.*?)_([0-9a-fA-F]{32})_(.*)$', 3) AS audio_id
    FROM stored_scripts
    WHERE iserrorscript = 'False' AND isaudioarchived IS DISTINCT FROM 'True'
      AND regexp_matches(script_guid, '^(.*?)_([0-9a-fA-F]{32})_(.*)$')
)
SELECT path, split_part(string_split(path, '/')[-1], '.', 1) AS audio_id, 'archive/' || path AS destination
FROM audio_listing WHERE split_part(string_split(path, '/')[-1], '.', 1) IN (SELECT audio_id FROM pending)"""

TRANSCRIPT_ARCHIVE_PLAN = f"""
WITH batches AS (
    SELECT DISTINCT regexp_replace(regexp_extract(script_guid, '^(.*?)_([0-9a-fA-F]{{32}})_(.*)$', 2),
           '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})$', '\\1-\\2-\\3-\\4-\\5') AS batch_uuid
    FROM stored_scripts WHERE regexp_matches(script_guid, '^(.*?)_([0-9a-fA-F]{{32}})_(.*)$')
),
selected AS (
    SELECT path, min(seg) AS batch_uuid
    FROM (SELECT DISTINCT path, unnest(string_split(path, '/')) AS seg FROM transcript_docs)
    WHERE seg IN (SELECT batch_uuid FROM batches)
    GROUP BY path
),
planned AS (
    SELECT path, batch_uuid,
           strftime({RUN_TS}, '%Y%m%d') || '/' || string_split(path, '/')[1] || '/' || string_split(path, '/')[-1] AS destination
    FROM selected
)
SELECT *, count(*) OVER (PARTITION BY destination) > 1 AS collision FROM planned"""

# Unicode white space as Java's (?U)\s sees it, spelled out for RE2.
WS = r"\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def words(col: str) -> str:
    return f"CAST(coalesce(len(regexp_extract_all({col}, '[^{WS}]+')), 0) AS BIGINT)"


PROMPT_PATH = r"^prompts_source/([^/]+)/([^/]+)_prompts_source/[^/]+$"

PROMPT_FILE_OUTCOMES = "WITH " + ACCOUNTS_CTE + f""",
pkeys AS (
    SELECT prompts_id, account_id, lower(verification_group) AS verification_group, isenable,
           {prompt_keys('prompts')} AS keys
    FROM prompt_store
),
files AS (
    SELECT path, content,
           CASE WHEN regexp_matches(path, '{PROMPT_PATH}') THEN regexp_extract(path, '{PROMPT_PATH}', 1) END AS folder,
           CASE WHEN regexp_matches(path, '{PROMPT_PATH}') THEN lower(regexp_extract(path, '{PROMPT_PATH}', 2)) END
               AS verification_group
    FROM prompt_uploads
),
f2 AS (
    SELECT f.path, a.account_id, f.verification_group,
           len(regexp_extract_all(f.content, '[^{WS}]+')) AS n_words, {prompt_keys('f.content')} AS tags
    FROM files f LEFT JOIN accounts a ON a.account_key = lower(f.folder)
),
k AS (SELECT path, account_id, verification_group, unnest(tags) AS tag FROM f2),
kc AS (
    SELECT path,
           bool_or(tag NOT IN (SELECT lower(evaluationtag_name) FROM evaluation_tags)) AS unregistered,
           bool_or(NOT EXISTS (SELECT 1 FROM checklist_rows c WHERE c.account_id = k.account_id
                   AND lower(trim(c.evaluation_tag)) = k.tag AND lower(trim(c.verificationtype)) = k.verification_group))
               AS no_scenario,
           bool_or(EXISTS (SELECT 1 FROM pkeys p WHERE p.isenable AND p.account_id = k.account_id
                   AND p.verification_group = k.verification_group AND list_contains(p.keys, k.tag))) AS held
    FROM k GROUP BY path
),
early AS (
    SELECT f2.*,
           CASE WHEN account_id IS NULL THEN 'account'
                WHEN n_words > 10000 THEN 'length'
                WHEN tags IS NULL OR len(tags) = 0 THEN 'format'
                WHEN kc.unregistered THEN 'unregistered'
                WHEN kc.no_scenario THEN 'no_scenario'
                WHEN kc.held THEN 'conflict' END AS early_check
    FROM f2 LEFT JOIN kc USING (path)
),
eligible AS (SELECT path, account_id, verification_group, unnest(tags) AS tag FROM early WHERE early_check IS NULL),
clash AS (
    SELECT DISTINCT path FROM (
        SELECT path, min(path) OVER (PARTITION BY account_id, verification_group, tag) AS holder FROM eligible
    ) WHERE holder < path
),
outcome AS (
    SELECT e.path, e.account_id, e.verification_group,
           coalesce(e.early_check, CASE WHEN c.path IS NOT NULL THEN 'conflict' END) AS failed_check, e.tags
    FROM early e LEFT JOIN clash c USING (path)
)
SELECT path, account_id, verification_group,
       CASE WHEN failed_check IS NULL THEN 'Succeeded' ELSE 'Failed' END AS status, failed_check, tags,
       CASE WHEN failed_check IS NULL THEN CAST((SELECT coalesce(max(prompts_id), 0) FROM prompt_store)
            + row_number() OVER (PARTITION BY failed_check IS NULL ORDER BY path) AS INTEGER) END AS prompts_id
FROM outcome"""

NEW_CHECKLIST_ROWS = f"""
WITH norm AS (
    SELECT sheet_file, sheet_row, audit_scenario_id, account_id, lower(trim(evaluation_tag)) AS evaluation_tag,
           category, source, criticality, {checklist_text('question')} AS question, {checklist_text('criteria')} AS criteria,
           TRY_CAST(explanation AS INTEGER) AS explanation, example,
           coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'), try_strptime(created_date, '%Y-%m-%d'),
                    try_strptime(created_date, '%d/%m/%Y')) AS created_date,
           created_by, {text_bool('is_enabled')} AS is_enabled, lower(verificationtype) AS verificationtype,
           {text_bool('is_unauth_eval_tag')} AS is_unauth_eval_tag, {RUN_TS} AS updated_date
    FROM checklist_rows
),
new_rows AS (SELECT * FROM norm WHERE evaluation_tag NOT IN (SELECT lower(evaluationtag_name) FROM evaluation_tags)),
firsts AS (SELECT DISTINCT ON (evaluation_tag) * FROM new_rows ORDER BY evaluation_tag, sheet_file, sheet_row),
ids AS (
    SELECT evaluation_tag,
           CAST((SELECT coalesce(max(evaluationtag_id), 0) FROM evaluation_tags)
                + row_number() OVER (ORDER BY sheet_file, sheet_row) AS INTEGER) AS evaluationtag_id,
           coalesce(account_id IN (SELECT account_id FROM tenants WHERE accountname = 'StandardCallAudit'), false)
               AS is_standard
    FROM firsts
)
SELECT n.sheet_file, n.sheet_row, n.audit_scenario_id, n.account_id, n.evaluation_tag, i.evaluationtag_id, i.is_standard,
       n.category, n.source, n.criticality, n.question, n.criteria, n.explanation, n.example, n.created_date,
       n.created_by, n.is_enabled, n.verificationtype, n.is_unauth_eval_tag, n.updated_date
FROM new_rows n JOIN ids i USING (evaluation_tag)"""

PHRASE_TEXTS = """
WITH f AS (
    SELECT DISTINCT ON (path) path,
           CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS b
    FROM transcript_docs WHERE contains(string_split(path, '/')[-1], '.json')
),
p AS (
    SELECT path, json_transform(json_extract(b, '$.recognizedPhrases'),
           '[{"channel":"INTEGER","offsetInTicks":"BIGINT","durationInTicks":"BIGINT","nBest":[{"display":"VARCHAR"}]}]') AS ph
    FROM f
    WHERE CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' ELSE false END
      AND CASE WHEN json_valid(b) AND json_type(b) = 'OBJECT' THEN json_type(json_extract(b, '$.recognizedPhrases')) = 'ARRAY'
               ELSE false END
),
e AS (SELECT path, unnest(ph) AS x, unnest(range(1, len(ph) + 1)) AS idx FROM p)
SELECT path, x.channel AS channel,
       nullif(string_agg(x.nBest[1].display, ' ' ORDER BY x.offsetInTicks NULLS FIRST, idx)
              FILTER (WHERE x.nBest[1].display IS NOT NULL AND x.nBest[1].display <> ''), '') AS text,
       count(*) AS n_phrases, CAST(sum(x.durationInTicks) AS BIGINT) AS talk_ticks
FROM e GROUP BY path, x.channel"""

SCRIPT_ID = "'^(.*?)_([0-9a-fA-F]{32})_(.*)$'"

KEYWORD_VERDICTS = "WITH " + ACCOUNTS_CTE + "," + TYPED_CALLS_CTE + f""",
scrubbed AS (
    SELECT script_guid, {redacted('agent_text')} AS agent_text, {redacted('customer_text')} AS customer_text
    FROM typed_calls WHERE is_error = false AND coalesce(pii_scrubbed, false) = false
),
calls AS (
    SELECT s.*, a.account_id FROM scrubbed s
    JOIN accounts a ON regexp_matches(s.script_guid, {SCRIPT_ID})
                   AND a.account_key = lower(regexp_extract(s.script_guid, {SCRIPT_ID}, 1))
),
active AS (
    SELECT DISTINCT ON (account_id, lower(verification_group))
           prompts_id, account_id, lower(verification_group) AS verification_group, {prompt_keys('prompts')} AS keys
    FROM prompt_store WHERE isenable ORDER BY account_id, lower(verification_group), prompts_id DESC
),
pairs AS (SELECT c.*, p.prompts_id, p.verification_group, unnest(p.keys) AS tag FROM calls c JOIN active p USING (account_id))
SELECT script_guid, prompts_id, verification_group, tag,
       CASE WHEN contains(lower(CASE verification_group WHEN 'agent' THEN agent_text WHEN 'customer' THEN customer_text END),
                          replace(tag, '_', ' ')) THEN 'Yes' ELSE 'No' END AS status
FROM pairs"""

STAGE_BACKLOG = "WITH " + TYPED_CALLS_CTE + """
SELECT account_name, count(*) AS n_calls, count(*) FILTER (WHERE is_error) AS n_errors,
       count(*) FILTER (WHERE is_error = false AND pii_scrubbed IS NOT true) AS pending_scrub,
       count(*) FILTER (WHERE is_error = false AND is_audio_archived IS NOT true) AS pending_audio_archive
FROM typed_calls GROUP BY account_name"""

TRANSCRIPT_ERRORS = "WITH " + PARSED_CTES + """,
totals AS (SELECT account_name, count(*) AS total FROM parsed GROUP BY account_name)
SELECT p.account_name, p.details, count(*) AS n_files, count(*) / any_value(t.total) AS share
FROM parsed p JOIN totals t ON t.account_name IS NOT DISTINCT FROM p.account_name
WHERE p.is_error GROUP BY p.account_name, p.details"""

CALL_TEXT_SIZES = "WITH " + PARSED_CTES + f"""
SELECT path, script_guid, account_name, {words('agent_text')} AS agent_words, {words('customer_text')} AS customer_words,
       CAST(coalesce(length(agent_text), 0) AS BIGINT) AS agent_chars,
       CAST(coalesce(length(customer_text), 0) AS BIGINT) AS customer_chars
FROM parsed"""

UNKNOWN_ACCOUNT_FILES = "WITH " + ACCOUNTS_CTE + """
SELECT path, folder, CASE WHEN a.account_key IS NULL THEN 'unknown' ELSE 'disabled' END AS reason
FROM (SELECT DISTINCT path, string_split(path, '/')[1] AS folder FROM transcript_docs
      WHERE contains(string_split(path, '/')[-1], '.json')) f
LEFT JOIN accounts a ON a.account_key = lower(f.folder)
WHERE a.account_key IS NULL OR a.is_enabled = false"""

ORPHAN_AUDIO = "WITH " + PARSED_CTES + "," + TYPED_CALLS_CTE + """
SELECT path, split_part(string_split(path, '/')[-1], '.', 1) AS stem, length, modification_time
FROM audio_listing
WHERE split_part(string_split(path, '/')[-1], '.', 1) NOT IN (
    SELECT audio_id FROM parsed WHERE audio_id IS NOT NULL
    UNION SELECT audio_id FROM typed_calls WHERE audio_id IS NOT NULL)"""

CALLS_WITHOUT_AUDIO = "WITH " + TYPED_CALLS_CTE + """
SELECT script_guid, audio_id, created_at FROM typed_calls
WHERE is_error = false AND is_audio_archived IS NOT true AND audio_id IS NOT NULL
  AND audio_id NOT IN (SELECT split_part(string_split(path, '/')[-1], '.', 1) FROM audio_listing)"""

ANSWERS_WITHOUT_CALLS = "WITH " + PARSED_CTES + """
SELECT script_guid, count(*) AS n_answers, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM model_answers
WHERE script_guid NOT IN (SELECT script_guid FROM parsed WHERE script_guid IS NOT NULL
                          UNION SELECT script_guid FROM stored_scripts WHERE script_guid IS NOT NULL)
GROUP BY script_guid"""

PASS_RATE_BY_ACCOUNT_TAG = "WITH " + VERDICT_CTES + """
SELECT account_id, evaluation_tag, count(*) AS n_verdicts,
       count(*) FILTER (WHERE lower(trim(result_status)) = 'yes') AS n_yes,
       count(*) FILTER (WHERE lower(trim(result_status)) = 'yes') / count(*) AS yes_rate
FROM verdicts GROUP BY 1, 2"""

PASS_RATE_BY_MONTH = "WITH " + VERDICT_CTES + """
SELECT account_id, evaluation_tag, strftime(received_at, '%Y%m') AS month, count(*) AS n_verdicts,
       count(*) FILTER (WHERE lower(trim(result_status)) = 'yes') AS n_yes,
       count(*) FILTER (WHERE lower(trim(result_status)) = 'yes') / count(*) AS yes_rate
FROM verdicts GROUP BY 1, 2, 3"""

COMPLETE_CALLS = "WITH " + VERDICT_CTES + """
SELECT * FROM verdicts WHERE script_guid IN (SELECT script_guid FROM verdicts GROUP BY 1 HAVING count(*) >= 45)"""

VERDICT_CHANGES = "WITH " + ANSWER_ROWS_CTE + f""",
v AS (SELECT script_guid, tag, received_at, min(lower(trim(status))) AS s
      FROM ({verdict_rows('answer_rows')}) WHERE payload_ok GROUP BY 1, 2, 3)
SELECT script_guid, tag, arg_min(s, received_at) AS first_status, arg_max(s, received_at) AS last_status,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS n_answers
FROM v GROUP BY 1, 2
HAVING count(*) >= 2 AND arg_min(s, received_at) IS DISTINCT FROM arg_max(s, received_at)"""

REPORT_CHANGES = "WITH " + VERDICT_CTES + """,
hist AS (SELECT script_guid, lower(trim(evaluationtag)) AS tag, list_sort(list_distinct(list(lower(trim(resultstatus)))))
                AS history_statuses FROM report_history GROUP BY 1, 2),
fresh AS (SELECT DISTINCT script_guid, evaluation_tag AS tag, lower(trim(result_status)) AS fresh_status FROM verdicts)
SELECT f.script_guid, f.tag, h.history_statuses, f.fresh_status
FROM fresh f JOIN hist h USING (script_guid, tag)
WHERE NOT list_contains(h.history_statuses, f.fresh_status)"""

CRITICAL_FAILURES = "WITH " + REPORT_CTES + """
SELECT script_guid, arg_min(accountname, sl_no) AS accountname, count(*) AS n_failed,
       list_sort(list_distinct(list(evaluationtag))) AS failed_tags
FROM report
WHERE lower(trim(criticality)) IN ('high', 'critical') AND lower(trim(resultstatus)) = 'no'
GROUP BY script_guid"""

ACCOUNT_SCORECARD = "WITH " + REPORT_CTES + """,
per_call AS (SELECT accountname, script_guid, count(*) AS n_items,
                    count(*) FILTER (WHERE lower(trim(resultstatus)) = 'yes') AS n_yes FROM report GROUP BY 1, 2)
SELECT accountname, count(*) AS n_calls, count(*) FILTER (WHERE n_yes = n_items) AS n_all_pass,
       avg(n_yes / n_items) AS avg_pass_share
FROM per_call GROUP BY accountname"""

LANDED_CTE = """
landed AS (SELECT DISTINCT ON (path) path, modification_time FROM transcript_docs)"""

MONTHLY_AUDIT_SUMMARY = "WITH " + REPORT_CTES + "," + LANDED_CTE + """
SELECT p.account_name, strftime(l.modification_time, '%Y%m') AS month, count(*) AS n_files,
       count(*) FILTER (WHERE p.is_error) AS n_errors, count(*) FILTER (WHERE p.is_unauthenticated) AS n_unauthenticated,
       count(DISTINCT p.script_guid) FILTER (WHERE p.script_guid IN (SELECT script_guid FROM verdicts)) AS n_scored
FROM parsed p JOIN landed l USING (path)
GROUP BY 1, 2"""

BATCH_PROGRESS = "WITH " + PARSED_CTES + "," + LANDED_CTE + """
SELECT p.batch_id, min(p.account_name) AS account_name, count(DISTINCT p.path) AS n_files,
       count(*) FILTER (WHERE p.is_error) AS n_errors,
       count(DISTINCT p.script_guid) FILTER (WHERE p.script_guid IN (SELECT script_guid FROM stored_scripts)) AS n_already_stored,
       count(DISTINCT p.script_guid) FILTER (WHERE p.script_guid IN (SELECT script_guid FROM model_answers)) AS n_answered,
       min(l.modification_time) AS first_landed, max(l.modification_time) AS last_landed
FROM parsed p JOIN landed l USING (path)
WHERE p.batch_id IS NOT NULL GROUP BY p.batch_id"""

ANSWER_LATENCY = "WITH " + PARSED_CTES + "," + LANDED_CTE + """,
calls AS (SELECT DISTINCT ON (p.script_guid) p.script_guid, p.account_name, l.modification_time
          FROM parsed p JOIN landed l USING (path) WHERE p.script_guid IS NOT NULL ORDER BY p.script_guid, p.path),
firsts AS (SELECT script_guid, min(received_at) AS first_at FROM model_answers GROUP BY 1),
lat AS (SELECT c.account_name, (epoch_us(f.first_at) - epoch_us(c.modification_time)) / 1e6 AS s
        FROM calls c JOIN firsts f USING (script_guid))
SELECT account_name, count(*) AS n_calls, avg(s) AS avg_latency_s, max(s) AS max_latency_s FROM lat GROUP BY 1"""

RECOVERED_CALLS = "WITH " + PARSED_CTES + "," + TYPED_CALLS_CTE + """,
good AS (SELECT DISTINCT ON (script_guid) * FROM parsed WHERE is_error = false AND script_guid IS NOT NULL
         ORDER BY script_guid, path)
SELECT t.script_guid, t.details AS old_details, g.path, g.customer_text, g.agent_text, g.is_unauthenticated
FROM typed_calls t JOIN good g USING (script_guid) WHERE t.is_error"""

LATE_TRANSCRIPTS = "WITH " + PARSED_CTES + """,
h AS (
    SELECT DISTINCT ON (path) path, modification_time,
           CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS b
    FROM transcript_docs WHERE contains(string_split(path, '/')[-1], '.json')
),
t AS (
    SELECT path, modification_time,
           coalesce(try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(ts, '%Y-%m-%dT%H:%M:%S.%fZ')) AS call_ts
    FROM (SELECT *, CASE WHEN json_valid(b) THEN CASE WHEN json_type(b) = 'OBJECT'
                         THEN json_extract_string(b, '$.timestamp') END END AS ts FROM h)
)
SELECT t.path, p.script_guid, strftime(call_ts, '%Y%m') AS call_month, strftime(modification_time, '%Y%m') AS landed_month,
       CAST(floor((epoch_us(modification_time) - epoch_us(call_ts)) / 1e6 / 86400) AS INTEGER) AS days_late
FROM t LEFT JOIN parsed p USING (path)
WHERE call_ts IS NOT NULL AND strftime(modification_time, '%Y%m') > strftime(call_ts, '%Y%m')"""

TALK_TIME = "WITH " + PARSED_CTES + ", phr AS (" + PHRASE_TEXTS + """)
SELECT q.path, p.script_guid, q.agent_ticks, q.customer_ticks,
       CASE WHEN q.agent_ticks + q.customer_ticks <> 0 THEN q.agent_ticks / (q.agent_ticks + q.customer_ticks) END AS agent_share
FROM (SELECT path, CAST(coalesce(sum(talk_ticks) FILTER (WHERE channel = 1), 0) AS BIGINT) AS agent_ticks,
             CAST(coalesce(sum(talk_ticks) FILTER (WHERE channel = 0), 0) AS BIGINT) AS customer_ticks
      FROM phr GROUP BY path) q
LEFT JOIN parsed p USING (path)"""

TAG_COVERAGE = f"""
WITH pkeys AS (
    SELECT account_id, trim(lower(verification_group)) AS g, unnest({prompt_keys('prompts')}) AS tag
    FROM prompt_store WHERE isenable
)
SELECT account_id, tag, verification_type, n_rows,
       tag IN (SELECT lower(evaluationtag_name) FROM evaluation_tags) AS is_registered,
       EXISTS (SELECT 1 FROM pkeys p WHERE p.account_id = c.account_id AND p.g = c.verification_type
               AND p.tag = c.tag) AS has_enabled_prompt
FROM (SELECT account_id, lower(trim(evaluation_tag)) AS tag, lower(trim(verificationtype)) AS verification_type,
             count(*) AS n_rows
      FROM checklist_rows GROUP BY 1, 2, 3) c"""

CHECKLIST_VERSION_DIFF = f"""
WITH sheets AS (
    SELECT account_id, min(sheet_file) AS old_sheet, max(sheet_file) AS new_sheet
    FROM checklist_rows GROUP BY account_id HAVING count(DISTINCT sheet_file) >= 2
),
firsts AS (
    SELECT DISTINCT ON (account_id, sheet_file, lower(trim(evaluation_tag)))
           account_id, sheet_file, lower(trim(evaluation_tag)) AS tag,
           {checklist_text('question')} AS q, {checklist_text('criteria')} AS c
    FROM checklist_rows ORDER BY account_id, sheet_file, lower(trim(evaluation_tag)), sheet_row
),
o AS (SELECT f.* FROM firsts f JOIN sheets s ON s.account_id = f.account_id AND f.sheet_file = s.old_sheet),
n AS (SELECT f.* FROM firsts f JOIN sheets s ON s.account_id = f.account_id AND f.sheet_file = s.new_sheet),
j AS (
    SELECT coalesce(o.account_id, n.account_id) AS account_id, coalesce(o.tag, n.tag) AS tag,
           CASE WHEN o.tag IS NULL THEN 'added' WHEN n.tag IS NULL THEN 'removed'
                WHEN o.q IS DISTINCT FROM n.q OR o.c IS DISTINCT FROM n.c THEN 'changed' END AS change
    FROM o FULL OUTER JOIN n ON o.account_id = n.account_id AND o.tag = n.tag
)
SELECT j.account_id, j.tag, j.change, s.old_sheet, s.new_sheet FROM j JOIN sheets s USING (account_id)
WHERE j.change IS NOT NULL"""

PII_EXPOSURE = "WITH " + TYPED_CALLS_CTE + f""",
f AS (
    SELECT script_guid, account_name, 'agent' AS side, unnest({finding_types('agent_text')}) AS entity_type
    FROM typed_calls WHERE is_error = false
    UNION ALL
    SELECT script_guid, account_name, 'customer', unnest({finding_types('customer_text')})
    FROM typed_calls WHERE is_error = false
)
SELECT account_name, side, entity_type, count(*) AS n_findings, count(DISTINCT script_guid) AS n_calls
FROM f GROUP BY 1, 2, 3"""

REDACTED_UNTIL_CLEAN = f"""
SELECT DISTINCT script_guid,
       {redacted("nullif(script_agent, 'NA')")} AS agent_text,
       {redacted("nullif(script_customer, 'NA')")} AS customer_text,
       CAST(coalesce(len(regexp_extract_all(nullif(script_agent, 'NA'), '{RECOGNIZER}')), 0) AS INTEGER) AS agent_rounds,
       CAST(coalesce(len(regexp_extract_all(nullif(script_customer, 'NA'), '{RECOGNIZER}')), 0) AS INTEGER) AS customer_rounds
FROM (SELECT DISTINCT script_guid, script_agent, script_customer FROM stored_scripts)"""

# Query name -> reference SQL, for every job whose result is fully determined.
BY_QUERY = {
    "parse_transcripts": PARSED_TRANSCRIPTS,
    "extract_transcripts": EXTRACTED_CALLS,
    "migrate_stored_scripts": MIGRATED_STORED_SCRIPTS,
    "scrub_transcripts": SCRUBBED_CALLS,
    "redact_text_table": REDACTED_DOCUMENTS,
    "redact_until_clean": REDACTED_UNTIL_CLEAN,
    "parse_model_answers": PARSED_MODEL_ANSWERS,
    "store_model_answers": STORED_VERDICTS,
    "unmatched_verdicts": UNMATCHED_VERDICTS,
    "publish_audit_report": PUBLISHED_REPORT,
    "dedupe_report_history": DEDUPED_REPORT_HISTORY,
    "check_integrity": INTEGRITY_VIOLATIONS,
    "archive_audio": AUDIO_ARCHIVE_PLAN,
    "archive_transcripts": TRANSCRIPT_ARCHIVE_PLAN,
    "register_prompt_files": PROMPT_FILE_OUTCOMES,
    "upload_checklist": NEW_CHECKLIST_ROWS,
    "combine_phrases": PHRASE_TEXTS,
    "evaluate_calls_keyword": KEYWORD_VERDICTS,
    "stage_backlog": STAGE_BACKLOG,
    "transcript_error_breakdown": TRANSCRIPT_ERRORS,
    "call_text_sizes": CALL_TEXT_SIZES,
    "unknown_account_files": UNKNOWN_ACCOUNT_FILES,
    "orphan_audio": ORPHAN_AUDIO,
    "calls_without_audio": CALLS_WITHOUT_AUDIO,
    "answers_without_calls": ANSWERS_WITHOUT_CALLS,
    "pass_rate_by_account_tag": PASS_RATE_BY_ACCOUNT_TAG,
    "pass_rate_by_month": PASS_RATE_BY_MONTH,
    "complete_calls": COMPLETE_CALLS,
    "verdict_changes": VERDICT_CHANGES,
    "report_changes": REPORT_CHANGES,
    "critical_failures": CRITICAL_FAILURES,
    "account_scorecard": ACCOUNT_SCORECARD,
    "monthly_audit_summary": MONTHLY_AUDIT_SUMMARY,
    "batch_progress": BATCH_PROGRESS,
    "answer_latency_by_account": ANSWER_LATENCY,
    "recovered_calls": RECOVERED_CALLS,
    "late_transcripts": LATE_TRANSCRIPTS,
    "talk_time_by_channel": TALK_TIME,
    "tag_coverage": TAG_COVERAGE,
    "checklist_version_diff": CHECKLIST_VERSION_DIFF,
    "pii_exposure_by_account": PII_EXPOSURE,
}

NEW_EVALUATION_TAGS = f"""
WITH new_rows AS (
    SELECT sheet_file, sheet_row, account_id, lower(trim(evaluation_tag)) AS tag FROM checklist_rows
    WHERE lower(trim(evaluation_tag)) NOT IN (SELECT lower(evaluationtag_name) FROM evaluation_tags)
),
firsts AS (SELECT DISTINCT ON (tag) * FROM new_rows ORDER BY tag, sheet_file, sheet_row)
SELECT CAST((SELECT coalesce(max(evaluationtag_id), 0) FROM evaluation_tags)
            + row_number() OVER (ORDER BY sheet_file, sheet_row) AS INTEGER) AS evaluationtag_id,
       tag AS evaluationtag_name, {RUN_TS} AS created_date, {RUN_TS} AS updated_date, 'callqa' AS createdby,
       coalesce(account_id IN (SELECT account_id FROM tenants WHERE accountname = 'StandardCallAudit'), false)
           AS isstandardcallaudit
FROM firsts"""

ANSWER_RUN_STATUS = "WITH " + ANSWER_ROWS_CTE + """
SELECT script_guid, count(*) AS n_answers, count(*) FILTER (WHERE NOT payload_ok) AS n_empty,
       bool_or(NOT payload_ok) AS failed
FROM answer_rows GROUP BY script_guid"""

BY_QUERY["new_evaluation_tags"] = NEW_EVALUATION_TAGS
BY_QUERY["answer_run_status"] = ANSWER_RUN_STATUS

TRACED_CALLS = "WITH " + PARSED_CTES + """,
seen AS (
    SELECT script_guid, 1 AS stage, modification_time AS t FROM parsed JOIN transcript_docs USING (path)
    UNION ALL SELECT script_guid, 2, try_strptime(script_creationdate, '%Y-%m-%d %H:%M:%S') FROM stored_scripts
    UNION ALL SELECT script_guid, 3, script_piiscrubbeddate FROM scrubbed_calls
    UNION ALL SELECT script_guid, 4, received_at FROM model_answers
    UNION ALL SELECT script_guid, 5, try_strptime(executiondate, '%Y-%m-%d %H:%M:%S') FROM report_history
),
calls AS (
    SELECT script_guid, list(DISTINCT stage) AS had, max(stage) AS last, max(t) AS last_seen
    FROM seen WHERE script_guid IS NOT NULL GROUP BY script_guid
)
SELECT script_guid,
       CASE WHEN regexp_matches(script_guid, '^(.*?)_([0-9a-fA-F]{32})_(.*)$')
            THEN regexp_extract(script_guid, '^(.*?)_([0-9a-fA-F]{32})_(.*)$', 1) END AS account_name,
       ['landed', 'stored', 'scrubbed', 'answered', 'published'][last] AS last_stage,
       list_transform(list_filter(range(1, last), lambda s: NOT list_contains(had, s)),
                      lambda s: ['landed', 'stored', 'scrubbed', 'answered', 'published'][s]) AS skipped,
       last_seen
FROM calls"""

PURGED_CALLS = "WITH traced AS (" + TRACED_CALLS + ")," + PARSED_CTES + """,
calls AS (
    SELECT script_guid, coalesce(last_seen < TIMESTAMP '2025-01-01' - INTERVAL 90 DAY, false) AS expired,
           CASE WHEN regexp_matches(script_guid, '^(.*?)_([0-9a-fA-F]{32})_(.*)$')
                THEN regexp_extract(script_guid, '^(.*?)_([0-9a-fA-F]{32})_(.*)$', 3) END AS audio_id
    FROM traced
),
audio AS (
    SELECT c.script_guid FROM audio_listing a
    JOIN calls c ON c.audio_id = split_part(string_split(a.path, '/')[-1], '.', 1)
    WHERE c.audio_id NOT IN (SELECT audio_id FROM calls WHERE NOT expired AND audio_id IS NOT NULL)
),
gone AS (
    SELECT script_guid, 1 AS what FROM parsed JOIN transcript_docs USING (path)
    UNION ALL SELECT script_guid, 2 FROM audio
    UNION ALL SELECT script_guid, 3 FROM stored_scripts
    UNION ALL SELECT script_guid, 4 FROM scrubbed_calls
    UNION ALL SELECT script_guid, 5 FROM model_answers
)
SELECT script_guid, count(*) FILTER (WHERE what = 1) AS n_transcripts, count(*) FILTER (WHERE what = 2) AS n_audio,
       count(*) FILTER (WHERE what = 3) AS n_stored, count(*) FILTER (WHERE what = 4) AS n_scrubbed,
       count(*) FILTER (WHERE what = 5) AS n_answers
FROM gone WHERE script_guid IN (SELECT script_guid FROM calls WHERE expired) GROUP BY script_guid"""

VERDICT_ACCURACY = """
WITH human AS (
    SELECT script_guid, lower(trim(evaluation_tag)) AS tag, min(lower(trim(status))) AS h,
           count(DISTINCT lower(trim(status))) = 1 AS settled
    FROM call_reviews GROUP BY 1, 2
),
model AS (
    SELECT script_guid, lower(trim(evaluationtag)) AS tag, arg_max(lower(trim(resultstatus)), sl_no) AS m
    FROM report_history GROUP BY 1, 2
),
both_sides AS (SELECT * FROM human JOIN model USING (script_guid, tag)),
shares AS (
    SELECT tag, avg(CASE WHEN m = h THEN 1.0 ELSE 0 END) AS po,
           avg(CASE WHEN m = 'yes' THEN 1.0 ELSE 0 END) AS my, avg(CASE WHEN h = 'yes' THEN 1.0 ELSE 0 END) AS hy
    FROM both_sides WHERE settled AND m IN ('yes', 'no') AND h IN ('yes', 'no') GROUP BY tag
)
SELECT tag, count(*) AS n_pairs, count(*) FILTER (WHERE NOT settled) AS n_disputed,
       count(*) FILTER (WHERE settled AND m = h) AS n_agree,
       count(*) FILTER (WHERE settled AND m = 'yes' AND h = 'no') AS n_false_yes,
       count(*) FILTER (WHERE settled AND m = 'no' AND h = 'yes') AS n_false_no,
       count(*) FILTER (WHERE settled AND m <> h AND NOT (m IN ('yes', 'no') AND h IN ('yes', 'no'))) AS n_other,
       any_value(CASE WHEN my * hy + (1 - my) * (1 - hy) < 1
                      THEN (po - my * hy - (1 - my) * (1 - hy)) / (1 - my * hy - (1 - my) * (1 - hy)) END) AS kappa
FROM both_sides LEFT JOIN shares USING (tag) GROUP BY tag"""

EMERGING_ISSUES = "WITH " + PARSED_CTES + """,
stamped AS (
    SELECT DISTINCT ON (path) path,
           CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS b
    FROM transcript_docs
),
timed AS (
    SELECT path, coalesce(try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(ts, '%Y-%m-%dT%H:%M:%S.%fZ')) AS call_ts
    FROM (SELECT path, CASE WHEN json_valid(b) THEN CASE WHEN json_type(b) = 'OBJECT'
                            THEN json_extract_string(b, '$.timestamp') END END AS ts FROM stamped)
),
calls AS (
    SELECT DISTINCT ON (script_guid) account_name, CAST(date_trunc('week', call_ts) AS DATE) AS week,
           regexp_extract_all(lower(customer_text), '\\p{L}+') AS w
    FROM parsed JOIN timed USING (path)
    WHERE script_guid IS NOT NULL AND customer_text IS NOT NULL AND call_ts IS NOT NULL ORDER BY script_guid, path
),
phrases AS (
    SELECT account_name, week, unnest(list_distinct(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS phrase
    FROM calls
),
counts AS (SELECT account_name, week, phrase, count(*) AS n FROM phrases GROUP BY ALL),
totals AS (SELECT account_name, week, count(*) AS n FROM calls GROUP BY ALL),
compared AS (
    SELECT c.account_name, c.week, c.phrase, c.n AS n_calls, any_value(t.n) AS n_week,
           (SELECT coalesce(sum(e.n), 0) FROM counts e WHERE e.account_name = c.account_name AND e.phrase = c.phrase
              AND e.week < c.week AND e.week >= c.week - 28) AS earlier_calls,
           (SELECT sum(e.n) FROM totals e WHERE e.account_name = c.account_name AND e.week < c.week AND e.week >= c.week - 28) AS n_before
    FROM counts c JOIN totals t USING (account_name, week) WHERE c.n >= 3 GROUP BY ALL
)
SELECT account_name, week, phrase, n_calls, CAST(earlier_calls AS BIGINT) AS earlier_calls,
       CASE WHEN earlier_calls > 0 THEN (n_calls * n_before) / (earlier_calls * n_week) END AS rise
FROM compared WHERE n_before > 0 AND n_calls * n_before >= 2 * earlier_calls * n_week"""

BY_QUERY["trace_calls"] = TRACED_CALLS
BY_QUERY["purge_expired_calls"] = PURGED_CALLS
BY_QUERY["verdict_accuracy"] = VERDICT_ACCURACY
BY_QUERY["emerging_issues"] = EMERGING_ISSUES
