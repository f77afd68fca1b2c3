"""Monitoring and reporting queries over the audit tables.

All of them are grouped aggregations whose partial (map-side) aggregation
keeps the shuffle small even when one account holds a large share of calls;
distinct counts are first reduced per call and then summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callqa.operators.report import BUSINESS_COLUMNS
from callqa.functions import keys, pii
from callqa.functions.text import char_count, norm_key, normalise_checklist_text, word_count
from callqa.operators.dims import account_lookup, registered_tag_keys
from callqa.operators.results import stored_prompt_keys
from callqa.operators.transcripts import call_time, is_json_object, parse_files, strip_bom


def _is_yes(c: Column) -> Column:
    return F.lower(F.trim(c)) == "yes"


def _rate(n_yes: Column, n: Column) -> Column:
    return (n_yes.cast("double") / n.cast("double")).alias("yes_rate")


def pass_rate_by_account_tag(verdicts: DataFrame) -> DataFrame:
    g = verdicts.groupBy("account_id", "evaluation_tag").agg(
        F.count(F.lit(1)).alias("n_verdicts"), F.count_if(_is_yes(F.col("result_status"))).alias("n_yes")
    )
    return g.select("account_id", "evaluation_tag", "n_verdicts", "n_yes", _rate(F.col("n_yes"), F.col("n_verdicts")))


def pass_rate_by_month(verdicts: DataFrame) -> DataFrame:
    month = F.date_format("received_at", "yyyyMM").alias("month")
    g = verdicts.groupBy("account_id", "evaluation_tag", month).agg(
        F.count(F.lit(1)).alias("n_verdicts"), F.count_if(_is_yes(F.col("result_status"))).alias("n_yes")
    )
    return g.select(
        "account_id", "evaluation_tag", "month", "n_verdicts", "n_yes", _rate(F.col("n_yes"), F.col("n_verdicts"))
    )


def _flag_keys(df: DataFrame, key_sets: dict[str, DataFrame]) -> DataFrame:
    """Add a boolean column per entry: does ``script_guid`` occur in that key set.

    Rows without a key match nothing; they go round the joins, where they would
    all meet in one task.
    """
    keyless = df.filter(F.col("script_guid").isNull()).withColumns({name: F.lit(False) for name in key_sets})
    df = df.filter(F.col("script_guid").isNotNull())
    for name, ks in key_sets.items():
        marked = ks.select("script_guid").filter(F.col("script_guid").isNotNull()).distinct().withColumn(name, F.lit(True))
        df = df.join(marked, "script_guid", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
    return df.unionByName(keyless)


def monthly_audit_summary(parsed: DataFrame, landed: DataFrame, verdicts: DataFrame) -> DataFrame:
    rows = _flag_keys(parsed.join(landed, "path"), {"_scored": verdicts})
    rows = rows.withColumn("month", F.date_format("modification_time", "yyyyMM"))
    per_call = rows.groupBy("account_name", "month", "script_guid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_error")).alias("e"),
        F.count_if(F.col("is_unauthenticated")).alias("u"),
        F.bool_or("_scored").alias("s"),
    )
    scored = F.col("s") & F.col("script_guid").isNotNull()
    return per_call.groupBy("account_name", "month").agg(
        F.sum("n").cast("bigint").alias("n_files"),
        F.sum("e").cast("bigint").alias("n_errors"),
        F.sum("u").cast("bigint").alias("n_unauthenticated"),
        F.count_if(scored).cast("bigint").alias("n_scored"),
    )


def transcript_error_breakdown(parsed: DataFrame) -> DataFrame:
    totals = parsed.groupBy("account_name").agg(F.count(F.lit(1)).alias("_total"))
    errors = parsed.filter("is_error").groupBy("account_name", "details").agg(F.count(F.lit(1)).alias("n_files"))
    t = totals.withColumnRenamed("account_name", "_acc")
    joined = errors.join(t, errors["account_name"].eqNullSafe(t["_acc"]))
    return joined.select(
        "account_name",
        "details",
        F.col("n_files").cast("bigint"),
        (F.col("n_files").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def stage_backlog(calls: DataFrame) -> DataFrame:
    ok = F.col("is_error") == F.lit(False)
    return calls.groupBy("account_name").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("is_error") == F.lit(True)).alias("n_errors"),
        F.count_if(ok & ~F.coalesce(F.col("pii_scrubbed"), F.lit(False))).alias("pending_scrub"),
        F.count_if(ok & ~F.coalesce(F.col("is_audio_archived"), F.lit(False))).alias("pending_audio_archive"),
    )


def verdict_changes(verdicts: DataFrame) -> DataFrame:
    """Calls and tags whose normalised status differs between the first and last answer time."""
    per_time = verdicts.groupBy("script_guid", "tag", "received_at").agg(
        F.min(F.lower(F.trim("status"))).alias("s")
    )
    per_tag = per_time.groupBy("script_guid", "tag").agg(
        F.min_by("s", F.col("received_at")).alias("first_status"),
        F.max_by("s", F.col("received_at")).alias("last_status"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_answers"),
    )
    return per_tag.filter(
        (F.col("n_answers") >= 2) & ~F.col("first_status").eqNullSafe(F.col("last_status"))
    ).select("script_guid", "tag", "first_status", "last_status", "first_received_at", "last_received_at", "n_answers")


def report_changes(history: DataFrame, verdicts: DataFrame) -> DataFrame:
    hist = history.groupBy("script_guid", norm_key(F.col("evaluationtag")).alias("tag")).agg(
        F.array_sort(F.collect_set(F.lower(F.trim("resultstatus")))).alias("history_statuses")
    )
    fresh = verdicts.select(
        "script_guid", F.col("evaluation_tag").alias("tag"), F.lower(F.trim("result_status")).alias("fresh_status")
    ).distinct()
    joined = fresh.join(hist, ["script_guid", "tag"])
    return joined.filter(~F.array_contains("history_statuses", F.col("fresh_status"))).select(
        "script_guid", "tag", "history_statuses", "fresh_status"
    )


def critical_failures(report: DataFrame, levels: Sequence[str] = ("high", "critical")) -> DataFrame:
    """Per call with a failed item of these levels: how many and which; ``report`` has its rows before numbering."""
    failing = report.filter(
        F.lower(F.trim("criticality")).isin([lv.lower() for lv in levels]) & (F.lower(F.trim("resultstatus")) == "no")
    )
    rest = [c for c in BUSINESS_COLUMNS if c not in ("script_guid", "evaluationtag")]
    return failing.groupBy("script_guid").agg(
        # The account named in the call's first failing row, in report order.
        F.min_by("accountname", F.struct("_src", "evaluationtag", *rest)).alias("accountname"),
        F.count(F.lit(1)).alias("n_failed"),
        F.array_sort(F.collect_set("evaluationtag")).alias("failed_tags"),
    )


def account_scorecard(report: DataFrame) -> DataFrame:
    per_call = report.groupBy("accountname", "script_guid").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_if(_is_yes(F.col("resultstatus"))).alias("n_yes")
    )
    return per_call.groupBy("accountname").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("n_yes") == F.col("n_items")).alias("n_all_pass"),
        F.avg(F.col("n_yes").cast("double") / F.col("n_items").cast("double")).alias("avg_pass_share"),
    )


def orphan_audio(listing: DataFrame, parsed: DataFrame, calls: DataFrame) -> DataFrame:
    known = parsed.select("audio_id").unionByName(calls.select("audio_id")).filter(F.col("audio_id").isNotNull())
    files = listing.select("path", keys.file_stem(F.col("path")).alias("stem"), "length", "modification_time")
    return files.join(known.distinct(), files["stem"] == F.col("audio_id"), "left_anti")


def calls_without_audio(calls: DataFrame, listing: DataFrame) -> DataFrame:
    waiting = calls.filter(
        (F.col("is_error") == F.lit(False))
        & ~F.coalesce(F.col("is_audio_archived"), F.lit(False))
        & F.col("audio_id").isNotNull()
    )
    stems = listing.select(keys.file_stem(F.col("path")).alias("audio_id")).distinct()
    return waiting.join(stems, "audio_id", "left_anti").select("script_guid", "audio_id", "created_at")


def late_transcripts(header: DataFrame, parsed: DataFrame) -> DataFrame:
    timed = header.filter("is_object").select("path", "modification_time", call_time(F.col("call_timestamp")).alias("call_ts")).filter(
        F.col("call_ts").isNotNull()
    )
    months = timed.select(
        "path",
        "modification_time",
        "call_ts",
        F.date_format("call_ts", "yyyyMM").alias("call_month"),
        F.date_format("modification_time", "yyyyMM").alias("landed_month"),
    ).filter(F.col("landed_month") > F.col("call_month"))
    seconds = (F.unix_micros("modification_time") - F.unix_micros("call_ts")) / F.lit(1_000_000)
    out = months.join(parsed.select("path", "script_guid"), "path", "left")
    return out.select(
        "path",
        "script_guid",
        "call_month",
        "landed_month",
        F.floor(seconds / F.lit(86400)).cast("int").alias("days_late"),
    )


def talk_time_by_channel(phrases: DataFrame, parsed: DataFrame) -> DataFrame:
    per_path = phrases.groupBy("path").agg(
        F.coalesce(F.sum(F.when(F.col("channel") == 1, F.col("talk_ticks"))), F.lit(0)).cast("bigint").alias("agent_ticks"),
        F.coalesce(F.sum(F.when(F.col("channel") == 0, F.col("talk_ticks"))), F.lit(0)).cast("bigint").alias("customer_ticks"),
    )
    total = F.col("agent_ticks") + F.col("customer_ticks")
    share = F.when(total != 0, F.col("agent_ticks").cast("double") / total.cast("double"))
    out = per_path.join(parsed.select("path", "script_guid"), "path", "left")
    return out.select("path", "script_guid", "agent_ticks", "customer_ticks", share.alias("agent_share"))


def call_duration_quantiles(docs: DataFrame, parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    from callqa.operators.transcripts import is_json_object, json_files, strip_bom

    body = strip_bom(F.col("content"))
    seconds = F.when(is_json_object(body), F.from_json(body, "struct<durationInTicks:double>")["durationInTicks"] / F.lit(1e7))
    files = json_files(docs).select("path", "content")
    durations = files.select("path", seconds.alias("duration_s")).dropDuplicates(["path"])
    rows = durations.filter(F.col("duration_s").isNotNull()).join(parsed.select("path", "account_name"), "path")
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    g = rows.groupBy("account_name").agg(F.count(F.lit(1)).alias("n_calls"), q.alias("q"))
    return g.select(
        "account_name", "n_calls", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_pii_values(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    found = parsed.select(
        "account_name",
        F.explode(
            F.filter(
                F.coalesce(pii.matches(F.col("customer_text")), F.array().cast("array<string>")),
                lambda m: pii.entity_type(m) == "EMAIL_ADDRESS",
            )
        ).alias("email"),
    )
    return found.groupBy("account_name").agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.approx_count_distinct(F.lower("email"), rsd).cast("double").alias("distinct_emails"),
    )


def tag_coverage(checklist_rows: DataFrame, evaluation_tags: DataFrame, prompt_store: DataFrame) -> DataFrame:
    groups = checklist_rows.groupBy(
        "account_id",
        norm_key(F.col("evaluation_tag")).alias("tag"),
        norm_key(F.col("verificationtype")).alias("verification_type"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    registered = registered_tag_keys(evaluation_tags)
    asked = (
        stored_prompt_keys(prompt_store)
        .filter(F.col("isenable") == F.lit(True))
        .select(
            F.col("account_id").alias("p_account"),
            F.trim("verification_group").alias("p_group"),
            F.explode("keys").alias("p_tag"),
        )
        .distinct()
    )
    joined = groups.join(registered, groups["tag"] == registered["tag_key"], "left").join(
        asked,
        (groups["account_id"] == asked["p_account"])
        & (groups["verification_type"] == asked["p_group"])
        & (groups["tag"] == asked["p_tag"]),
        "left",
    )
    return joined.select(
        "account_id",
        "tag",
        "verification_type",
        "n_rows",
        F.col("tag_key").isNotNull().alias("is_registered"),
        F.col("p_tag").isNotNull().alias("has_enabled_prompt"),
    )


def unknown_account_files(docs: DataFrame, tenants: DataFrame) -> DataFrame:
    from callqa.operators.transcripts import json_files

    paths = json_files(docs).select("path", keys.first_segment(F.col("path")).alias("folder")).distinct()
    lookup = account_lookup(tenants).select("account_key", "is_enabled")
    joined = paths.join(lookup, F.lower(paths["folder"]) == lookup["account_key"], "left")
    reason = F.when(F.col("account_key").isNull(), F.lit("unknown")).when(
        F.col("is_enabled") == F.lit(False), F.lit("disabled")
    )
    return joined.select("path", "folder", reason.alias("reason")).filter(F.col("reason").isNotNull())


def call_text_sizes(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "path",
        "script_guid",
        "account_name",
        word_count(F.col("agent_text")).alias("agent_words"),
        word_count(F.col("customer_text")).alias("customer_words"),
        char_count(F.col("agent_text")).alias("agent_chars"),
        char_count(F.col("customer_text")).alias("customer_chars"),
    )


def answer_latency_by_account(parsed: DataFrame, landed: DataFrame, answers: DataFrame) -> DataFrame:
    rows = parsed.filter(F.col("script_guid").isNotNull()).join(landed, "path")
    calls = rows.groupBy("script_guid").agg(
        F.min_by(F.struct("account_name", "modification_time"), F.col("path")).alias("c")
    )
    first_answer = answers.groupBy("script_guid").agg(F.min("received_at").alias("first_at"))
    joined = calls.join(first_answer, "script_guid")
    latency = (F.unix_micros("first_at") - F.unix_micros(F.col("c.modification_time"))) / F.lit(1_000_000)
    return (
        joined.select(F.col("c.account_name").alias("account_name"), latency.cast("double").alias("latency_s"))
        .groupBy("account_name")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.avg("latency_s").alias("avg_latency_s"),
            F.max("latency_s").alias("max_latency_s"),
        )
    )


def batch_progress(parsed: DataFrame, landed: DataFrame, stored: DataFrame, answers: DataFrame) -> DataFrame:
    rows = parsed.filter(F.col("batch_id").isNotNull()).join(landed, "path")
    rows = _flag_keys(rows, {"_stored": stored, "_answered": answers})
    # Paths are distinct already; a call may have several, so files are counted per call first.
    per_call = rows.groupBy("batch_id", "script_guid").agg(
        F.min("account_name").alias("account_name"),
        F.count("*").alias("n"),
        F.count_if("is_error").alias("e"),
        F.bool_or("_stored").alias("s"),
        F.bool_or("_answered").alias("a"),
        F.min("modification_time").alias("first"),
        F.max("modification_time").alias("last"),
    )
    return per_call.groupBy("batch_id").agg(
        F.min("account_name").alias("account_name"),
        F.sum("n").alias("n_files"),
        F.sum("e").alias("n_errors"),
        F.count_if("s").alias("n_already_stored"),
        F.count_if("a").alias("n_answered"),
        F.min("first").alias("first_landed"),
        F.max("last").alias("last_landed"),
    )


def recovered_calls(calls: DataFrame, parsed: DataFrame) -> DataFrame:
    failed = calls.filter(F.col("is_error") == F.lit(True)).select(
        "script_guid", F.col("details").alias("old_details")
    )
    good = parsed.filter((F.col("is_error") == F.lit(False)) & F.col("script_guid").isNotNull())
    best = good.groupBy("script_guid").agg(
        F.min_by(F.struct("path", "customer_text", "agent_text", "is_unauthenticated"), F.col("path")).alias("c")
    )
    return failed.join(best, "script_guid").select("script_guid", "old_details", "c.*")


def checklist_version_diff(checklist_rows: DataFrame) -> DataFrame:
    sheets = (
        checklist_rows.groupBy("account_id")
        .agg(
            F.count_distinct("sheet_file").alias("_n"),
            F.min("sheet_file").alias("old_sheet"),
            F.max("sheet_file").alias("new_sheet"),
        )
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )
    firsts = checklist_rows.groupBy("account_id", "sheet_file", norm_key(F.col("evaluation_tag")).alias("tag")).agg(
        F.min_by(
            F.struct(
                normalise_checklist_text(F.col("question")).alias("q"),
                normalise_checklist_text(F.col("criteria")).alias("c"),
            ),
            F.col("sheet_row"),
        ).alias("v")
    )
    s = sheets
    old = firsts.join(s, (firsts["account_id"] == s["account_id"]) & (firsts["sheet_file"] == s["old_sheet"])).select(
        firsts["account_id"], "tag", F.col("v").alias("old_v")
    )
    new = firsts.join(s, (firsts["account_id"] == s["account_id"]) & (firsts["sheet_file"] == s["new_sheet"])).select(
        firsts["account_id"], "tag", F.col("v").alias("new_v")
    )
    both = old.join(new, ["account_id", "tag"], "full_outer").join(s, "account_id")
    changed = ~F.col("old_v.q").eqNullSafe(F.col("new_v.q")) | ~F.col("old_v.c").eqNullSafe(F.col("new_v.c"))
    change = (
        F.when(F.col("old_v").isNull(), F.lit("added"))
        .when(F.col("new_v").isNull(), F.lit("removed"))
        .when(changed, F.lit("changed"))
    )
    return both.select("account_id", "tag", change.alias("change"), "old_sheet", "new_sheet").filter(
        F.col("change").isNotNull()
    )


def answers_without_calls(answers: DataFrame, parsed: DataFrame, stored: DataFrame) -> DataFrame:
    known = parsed.select("script_guid").filter(F.col("script_guid").isNotNull()).unionByName(stored.select("script_guid"))
    orphan = answers.join(known.distinct(), "script_guid", "left_anti")
    return orphan.groupBy("script_guid").agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def verdict_accuracy(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per checklist tag, how far the newest published verdicts agree with human reviews.

    Pairs of call and tag on which reviewers differ are disputed and only counted.
    Cohen's kappa covers pairs with 'yes' or 'no' on both sides; it is NULL if there
    are none or all of them say the same.
    """
    pair = ["script_guid", "tag"]
    human = reviews.groupBy("script_guid", norm_key(F.col("evaluation_tag")).alias("tag")).agg(
        F.min(norm_key(F.col("status"))).alias("human"), F.max(norm_key(F.col("status"))).alias("_other")
    )
    model = history.groupBy("script_guid", norm_key(F.col("evaluationtag")).alias("tag")).agg(F.max_by(norm_key(F.col("resultstatus")), "sl_no").alias("model"))
    both = human.join(model, pair).withColumn("settled", F.col("human") == F.col("_other"))
    says = lambda model, human: F.count_if(F.col("settled") & (F.col("model") == model) & (F.col("human") == human))
    per_tag = both.groupBy("tag").agg(
        F.count("*").alias("n_pairs"),
        F.count_if(~F.col("settled")).alias("n_disputed"),
        F.count_if(F.col("settled") & (F.col("model") == F.col("human"))).alias("n_agree"),
        says("yes", "no").alias("n_false_yes"),
        says("no", "yes").alias("n_false_no"),
        says("yes", "yes").alias("_yes"),
        says("no", "no").alias("_no"),
    )
    yes, no, false_yes, false_no = (F.col(c).cast("double") for c in ("_yes", "_no", "n_false_yes", "n_false_no"))
    n = yes + no + false_yes + false_no
    by_chance = ((yes + false_yes) * (yes + false_no) + (no + false_no) * (no + false_yes)) / (n * n)
    mixed = (yes < n) & (no < n)
    return per_tag.select(
        "tag", "n_pairs", "n_disputed", "n_agree", "n_false_yes", "n_false_no",
        (F.col("n_pairs") - F.col("n_disputed") - F.col("n_agree") - F.col("n_false_yes") - F.col("n_false_no")).alias("n_other"),
        F.when(mixed, ((yes + no) / n - by_chance) / (1 - by_chance)).alias("kappa"),
    )


def emerging_issues(docs: DataFrame, tenants: DataFrame, least_calls: int = 3, least_rise: int = 2, weeks: int = 4) -> DataFrame:
    """Two-word phrases of customers whose share of an account's calls in a week is ``least_rise`` times that of the ``weeks`` before.

    Each call counts once per phrase.  Weeks begin on Mondays, in UTC.
    """
    body = strip_bom(F.col("content"))
    timed = docs.withColumn("called", F.when(is_json_object(body), call_time(F.get_json_object(body, "$.timestamp"))))
    usable = parse_files(timed, tenants, ["called"]).filter("script_guid is not null and customer_text is not null and called is not null")
    calls = usable.groupBy("script_guid").agg(F.min_by(F.struct("account_name", "called", "customer_text"), "path").alias("c")).select("c.*")
    words = F.regexp_extract_all(F.lower("customer_text"), F.lit(r"\p{L}+"), 0)
    # The number of a week since that of 1970-01-05, which was a Monday.
    week = F.floor((F.unix_date(F.to_date("called")) - 4) / 7).cast("int")
    calls = calls.select("account_name", week.alias("w"), words.alias("words"))
    before = lambda *key: Window.partitionBy(*key).orderBy("w").rangeBetween(-weeks, -1)
    totals = calls.groupBy("account_name", "w").agg(F.count("*").alias("n_week"))
    totals = totals.withColumn("n_before", F.sum("n_week").over(before("account_name"))).filter("n_before > 0")
    pairs = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), lambda word, at: F.concat(word, F.lit(" "), F.get("words", at + 1)))
    phrases = calls.select("account_name", "w", F.explode(F.array_distinct(pairs)).alias("phrase"))
    counts = phrases.groupBy("account_name", "w", "phrase").agg(F.count("*").alias("n_calls"))
    earlier = F.coalesce(F.sum("n_calls").over(before("account_name", "phrase")), F.lit(0))
    often = counts.withColumn("earlier_calls", earlier).filter(F.col("n_calls") >= least_calls).join(totals, ["account_name", "w"])
    now, then = F.col("n_calls") * F.col("n_before"), F.col("earlier_calls") * F.col("n_week")
    return often.filter(now >= least_rise * then).select(
        "account_name", F.date_from_unix_date(F.col("w") * 7 + 4).alias("week"), "phrase", "n_calls", "earlier_calls", F.try_divide(now, then).alias("rise")
    )
