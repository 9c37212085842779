"""Cluster failure logs by their most likely cause, without a predefined list of causes.

There are three steps, each an aggregation and a join. Routine lines, which are similarly frequent in successful logs,
are dropped. The rest are mined for templates: among lines with the same token count and leading token, a token is
kept only where it is frequent (based on Vaarandi, "A data clustering algorithm for mining patterns from event logs",
2003). Each log is then assigned to the template of its most informative line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    equal_null,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    max_by,
    md5,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stubatlas.functions.definitions import STUB_EXCEPTION
from stubatlas.functions.run_output import (
    FAILURE_PREFIX,
    parse_failure_reason,
    is_summary_line,
    succeeded,
)
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.tasks import rebalance_partitions
from stubatlas.sources.storage import materialize

WILDCARD = "<*>"
# A token is kept in a template if at least this fraction of comparable lines has it at the same position.
MIN_WORD_SHARE = 0.25
# A line type is routine if its frequency in successful logs is at least this fraction of its frequency in failed logs.
ROUTINE_RATIO = 0.5

_LOG_COLUMNS = ["source", "log_id", "root_id", "exit_code"]
# Scores for how clearly a line explains a failure; all other lines score 0.
_STATES_REASON, _NAMES_FAILURE = 2, 1
_ANSI_ESCAPE_PATTERN = r"\x1B\[[0-9;]*[A-Za-z]"
_EXCEPTION_NAME_PATTERN = r"[\w.]*(?:Error|Exception)(?::|\z)"
_PROGRESS_LINE_PATTERN = r"\A[.FEsxX]*\s*(\[ *\d+%\])?\z"
# Matches values and paths: quoted text and tokens with a digit, slash, underscore or inner dot. Skips exception names.
_VARIABLE_TEXT_PATTERN = rf"""(?<!\S)(?!{_EXCEPTION_NAME_PATTERN})(?:'[^']*'\S*|"[^"]*"\S*|\S*?(?:[\p{{Nd}}/_]|\w\.\w)\S*)"""


def union_logs(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Union all attempt and run logs, regardless of outcome: source, log_id, root_id, exit_code, text."""

    def normalize(df: DataFrame, source: str, text: Column) -> DataFrame:
        key_cols = lit(source).alias("source"), col(f"{source}_id").alias("log_id")
        return df.select(*key_cols, "root_id", "exit_code", text.alias("text"))

    run_output = concat_ws("\n", "stdout", "stderr")
    return normalize(attempts, "attempt", col("log_text")).unionByName(
        normalize(runs, "run", run_output)
    )


def _extract_masked_messages(logs: DataFrame) -> DataFrame:
    """Return the distinct masked messages of each log, plus one sentinel row per log with a null message."""
    lines = split(
        regexp_replace(concat_ws("\n", "text", lit("")), _ANSI_ESCAPE_PATTERN, ""),
        r"[\r\n]+",
    )
    lines = rebalance_partitions(logs).select(
        *_LOG_COLUMNS, posexplode(lines).alias("line_number", "line")
    )
    line = btrim("line", lit(" \t"))
    reason = when(line.startswith(FAILURE_PREFIX), parse_failure_reason(line))
    # All stub exceptions count as one cause, regardless of their message.
    text = when(reason.startswith(STUB_EXCEPTION), STUB_EXCEPTION).otherwise(
        coalesce(reason, line)
    )
    is_noise = reason.isNull() & (
        line.rlike(_PROGRESS_LINE_PATTERN)
        | ((col("source") == "run") & is_summary_line(line))
    )
    has_reason = reason.isNotNull() | line.rlike(rf"\A{_EXCEPTION_NAME_PATTERN}")
    clarity = (
        when(has_reason, _STATES_REASON)
        .when(line.startswith(FAILURE_PREFIX), _NAMES_FAILURE)
        .otherwise(0)
    )
    message = when(~is_noise, regexp_replace(text, _VARIABLE_TEXT_PATTERN, WILDCARD))
    messages = lines.groupBy(*_LOG_COLUMNS, message.alias("message")).agg(
        F.max(clarity).alias("clarity"),
        count("*").alias("n_lines"),
        F.min(struct("line_number", line.alias("evidence"))).alias("first"),
    )
    lead_token = get(array_remove(_words("message"), WILDCARD), 0)
    return messages.select(
        *_LOG_COLUMNS,
        "message",
        coalesce(lead_token, "message").alias("lead"),
        "clarity",
        "n_lines",
        "first.*",
    )


def _words(message_col: str) -> Column:
    return split(message_col, r"\s+")


def _filter_failure_messages(messages: DataFrame) -> DataFrame:
    """Keep the messages from failed logs whose first unmasked token is not routine."""
    n_success = count_if(succeeded("exit_code"))
    n_failure = count_if(~succeeded("exit_code"))
    totals = (
        messages.filter(isnull("message"))
        .groupBy("source")
        .agg(n_success.alias("n_good"), n_failure.alias("n_bad"))
    )
    lead_tokens = (
        messages.filter(isnotnull("message")).select(*_LOG_COLUMNS, "lead").distinct()
    )
    lead_tokens = lookup_join(
        lead_tokens.groupBy("source", "lead").agg(
            n_success.alias("good"), n_failure.alias("bad")
        ),
        totals,
        ["source"],
    )
    success_freq = zeroifnull(try_divide("good", "n_good"))
    failure_freq = try_divide("bad", "n_bad")
    failure_tokens = lead_tokens.filter(success_freq < ROUTINE_RATIO * failure_freq)
    support = failure_tokens.select("source", "lead", col("bad").alias("support"))
    return lookup_join(
        messages.filter(~succeeded("exit_code")), support, ["source", "lead"]
    )


def _extract_templates(messages: DataFrame) -> DataFrame:
    """Return the template of each distinct message in the failed logs as ``cause``."""
    failed = messages.filter(~succeeded("exit_code") & isnotnull("message"))
    tokens = (
        failed.groupBy("lead", "message")
        .count()
        .select(
            md5("message").alias("digest"),
            xxhash64("lead", size(_words("message"))).alias("family"),
            "count",
            posexplode(_words("message")).alias("place", "word"),
        )
    )
    position_key = ["family", "place"]
    vocab = tokens.groupBy(*position_key, "word").agg(F.sum("count").alias("n_uses"))
    vocab = lookup_join(
        vocab,
        tokens.groupBy(*position_key).agg(F.sum("count").alias("n_lines")),
        position_key,
    )
    # In a small group, a token must occur at least three times or appear in every line.
    min_support = least(greatest(col("n_lines") * MIN_WORD_SHARE, lit(3)), "n_lines")
    template_token = when(col("n_uses") >= min_support, col("word")).otherwise(WILDCARD)
    vocab = vocab.select(*position_key, "word", template_token.alias("kept"))
    sorted_tokens = sort_array(collect_list(struct("place", "kept")))["kept"]
    return (
        lookup_join(tokens, vocab, [*position_key, "word"])
        .groupBy("digest")
        .agg(array_join(sorted_tokens, " ").alias("cause"))
    )


def cluster_failures(logs: DataFrame) -> DataFrame:
    """Return each distinct failed log with cluster_id, its template as ``cause`` and the log line as ``evidence``."""
    messages = materialize(_extract_masked_messages(logs))
    templated = lookup_join(
        _filter_failure_messages(messages).withColumn("digest", md5("message")),
        _extract_templates(messages),
        ["digest"],
    )
    candidates = templated.groupBy(
        "source", "log_id", "cause", "clarity", "support"
    ).agg(
        F.sum("n_lines").alias("n_lines"),
        F.min(struct("line_number", "evidence")).alias("first"),
    )
    # Rank explicit reasons first, then by frequency within the log, overall frequency and earliest line.
    sort_key = struct("clarity", "n_lines", "support", -col("first.line_number"))
    top_candidate = max_by(struct("cause", "first.evidence", "clarity"), sort_key)
    top_causes = candidates.groupBy("source", "log_id").agg(top_candidate.alias("line"))
    failed = messages.filter(~succeeded("exit_code") & isnull("message")).select(
        *_LOG_COLUMNS
    )
    default_cause = coalesce(
        concat(lit("no message, exit code "), "exit_code"),
        lit("no message, did not start"),
    )
    # A killed process's last output does not explain its termination unless it gives an explicit reason.
    was_killed = (col("exit_code") < 0) & ~equal_null(
        "line.clarity", lit(_STATES_REASON)
    )
    signal_cause = concat(lit("killed by signal "), -col("exit_code").cast("long"))
    cause = when(was_killed, signal_cause).otherwise(
        coalesce("line.cause", default_cause)
    )
    evidence = when(was_killed, None).otherwise(col("line.evidence"))
    cluster_id = left(md5(concat_ws(":", "source", cause)), lit(16))
    return failed.join(top_causes, ["source", "log_id"], "left").select(
        *_LOG_COLUMNS,
        cluster_id.alias("cluster_id"),
        cause.alias("cause"),
        evidence.alias("evidence"),
    )


def summarize_clusters(clustered_logs: DataFrame) -> DataFrame:
    """Return one row per cluster with its log count, distinct root count and an example log."""
    example = F.min(struct("log_id", "evidence"))
    return clustered_logs.groupBy("cluster_id", "source", "cause").agg(
        count("*").alias("n_logs"),
        count_distinct("root_id").alias("n_roots"),
        example["log_id"].alias("example_log_id"),
        example["evidence"].alias("example_line"),
    )
