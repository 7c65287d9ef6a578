"""Run-history and lineage analytics over the scheduler's run-log tables.

Each question the scheduler asks about one pipeline at a time is answered here for all
pipelines at once, as one query over the whole log. "Latest" always means: greatest
ordering value with NULL first (as a descending SQL sort puts it), ties broken by the
larger id; it is computed with a pre-aggregated ``max_by`` so a busy pipeline does not
end up whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import add_seconds, eq_ignore_case, seconds_between, ts_literal
from tessera.operators.lineage import downstream_edges, shortest_hops
from tessera.operators.maintenance import assign_ids, delete_keys, update_latest, update_where
from tessera.operators.relational import BROADCAST_ROW_LIMIT, has_at_most, latest_per_key, materialize, rows_at_group_max

START_SENTINEL = "dag_start"
STOP_SENTINEL = "dag_stop"

OPEN_JOB_STATES = ("RUNNING", "STARTING", "STOPPING", "WAITING")
FAILED_JOB_STATES = ("FAILED", "TIMEOUT", "ERROR")
DEFAULT_TIMEOUT_SECONDS = 3600
DEFAULT_MAX_RETRIES = 1


def _small(df: DataFrame) -> DataFrame:
    """Broadcast hint for a configuration-sized side, after checking its size."""
    return F.broadcast(df) if has_at_most(df, BROADCAST_ROW_LIMIT) else df


def latest_runs(runs: DataFrame, by: str = "execution_date", key: str = "dag_name") -> DataFrame:
    """The latest row of each ``key`` (``by`` descending, NULL first, then larger id)."""
    return latest_per_key(runs, [key], by, ["id"], nulls_first=True)


def tagged_pipelines(dags: DataFrame, tags: Iterable[str], split_tags: bool = False) -> DataFrame:
    """Distinct ``dag_name`` of pipelines carrying one of ``tags``.

    By default a tag matches the whole tag text (a comma list is one string, case and
    spaces count). ``split_tags`` matches any element of the comma list after trimming.
    """
    tags = list(tags)
    if split_tags:
        elems = F.transform(F.split(F.col("tag"), ","), lambda x: F.trim(x))
        cond = F.arrays_overlap(elems, F.array(*[F.lit(t) for t in tags]))
    else:
        cond = F.col("tag").isin(tags)
    return dags.where(cond).select("dag_name").distinct()


def dag_latest_status(dags: DataFrame, runs: DataFrame, tags: Iterable[str], split_tags: bool = False) -> DataFrame:
    """Latest run status of each tagged pipeline (NULL if it never ran) and whether it
    passed: status 'success' in any case."""
    names = tagged_pipelines(dags, tags, split_tags)
    latest = latest_runs(runs.select("dag_name", "execution_date", "status", "id"))
    out = names.join(latest, "dag_name", "left")
    return out.select("dag_name", "execution_date", "status", eq_ignore_case("status", "success").alias("passed"))


def failed_tasks(task_runs: DataFrame) -> DataFrame:
    """Tasks whose latest run (start descending, NULL first, then larger id) has a status
    other than RUNNING or SUCCESS, in any case (a NULL status is not reported). So a task whose
    retry succeeded is not listed. The pipeline of
    that latest run is reported with it, so filtering by pipeline follows the ranking."""
    latest = latest_per_key(task_runs.where(F.col("task_name").isNotNull()), ["task_name"], "start_date", ["id"])
    return (latest.where(~F.upper("status").isin("RUNNING", "SUCCESS"))
            .select("dag_name", "task_name", "run_id", "start_date", "status"))


def latest_job_runs(job_runs: DataFrame, dags: DataFrame) -> DataFrame:
    """For each job, its runs at the greatest non-NULL ``last_update_date`` (ties kept),
    for pipelines registered in ``dags``; a pipeline registered twice repeats its runs."""
    runs = job_runs.where(F.col("job_name").isNotNull()).select(
        "id", "dag_name", "job_name", "run_id", "job_status", "last_update_date")
    latest = rows_at_group_max(runs, ["job_name"], "last_update_date")
    registered = _small(dags.select("dag_name"))
    return latest.join(registered, "dag_name", "inner").select(
        "id", "dag_name", "job_name", "run_id", "job_status", "last_update_date")


def status_rollup(latest_job_runs_df: DataFrame, dags: DataFrame) -> DataFrame:
    """SUCCESS when every latest job run of the pipeline is exactly 'SUCCEEDED' (or there
    are none), otherwise FAILED; ``jobs`` counts the latest runs, repeats included."""
    per_dag = latest_job_runs_df.groupBy("dag_name").agg(
        F.bool_and(F.col("job_status").eqNullSafe("SUCCEEDED")).alias("_ok"), F.count(F.lit(1)).alias("jobs"))
    names = dags.select("dag_name").distinct()
    out = names.join(per_dag, "dag_name", "left")
    return out.select("dag_name", F.when(F.coalesce(F.col("_ok"), F.lit(True)), F.lit("SUCCESS"))
                      .otherwise(F.lit("FAILED")).alias("status"),
                      F.coalesce(F.col("jobs"), F.lit(0)).cast("long").alias("jobs"))


def dependency_readiness(dags: DataFrame, edges: DataFrame, runs: DataFrame) -> DataFrame:
    """Whether each pipeline may start: 'blocked' when an active upstream last failed or
    never ran, else 'waiting' when one has not finished, else 'ready' (also with no
    upstreams). The start sentinel is not an upstream."""
    names = dags.select("dag_name").distinct().where(~F.col("dag_name").isin(START_SENTINEL, STOP_SENTINEL))
    ups = (edges.where((F.col("is_active") == "Y") & (F.col("dependency_dag_name") != START_SENTINEL))
           .select("dag_name", F.col("dependency_dag_name").alias("upstream")).distinct())
    latest = latest_runs(runs.select("dag_name", "execution_date", "status", "id")).select(
        F.col("dag_name").alias("upstream"), F.col("status").alias("_status"), F.lit(True).alias("_ran"))
    state = ups.join(latest, "upstream", "left")
    lower = F.lower(F.col("_status"))
    blocking = F.col("_ran").isNull() | F.coalesce(lower == "failed", F.lit(False))
    pending = ~blocking & ~F.coalesce(lower == "success", F.lit(False))
    per_dag = state.groupBy("dag_name").agg(
        F.max(blocking.cast("int")).alias("_b"), F.max(pending.cast("int")).alias("_p"),
        F.count(F.lit(1)).alias("upstreams"))
    out = names.join(per_dag, "dag_name", "left")
    readiness = (F.when(F.col("_b") == 1, F.lit("blocked")).when(F.col("_p") == 1, F.lit("waiting"))
                 .otherwise(F.lit("ready")))
    return out.select("dag_name", readiness.alias("readiness"),
                      F.coalesce(F.col("upstreams"), F.lit(0)).cast("long").alias("upstreams"))


def status_mismatches(log_a: DataFrame, log_b: DataFrame) -> DataFrame:
    """Pipelines present in both logs whose latest statuses differ ignoring case; one NULL
    is a difference, two are not."""
    a = latest_runs(log_a.select("dag_name", "execution_date", "status", "id")).select(
        "dag_name", F.col("status").alias("status_a"))
    b = latest_runs(log_b.select("dag_name", "execution_date", "status", "id")).select(
        "dag_name", F.col("status").alias("status_b"))
    out = a.join(b, "dag_name", "inner")
    return out.where(~F.lower("status_a").eqNullSafe(F.lower("status_b"))).select("dag_name", "status_a", "status_b")


def direct_dependents(edges: DataFrame, runs: DataFrame) -> DataFrame:
    """For each pipeline whose latest run succeeded, its active direct successors (except
    the stop sentinel), to be triggered next; repeated edges give one row."""
    latest = latest_runs(runs.select("dag_name", "execution_date", "status", "id"))
    finished = latest.where(eq_ignore_case("status", "success")).select(F.col("dag_name").alias("finished_dag"))
    e = edges.where((F.col("is_active") == "Y") & (F.col("dag_name") != STOP_SENTINEL)).select(
        F.col("dependency_dag_name").alias("finished_dag"), "dag_name")
    return e.join(finished, "finished_dag", "left_semi").distinct()


def downstream_lineage(dags: DataFrame, edges: DataFrame, tags: Iterable[str], split_tags: bool = False,
                       max_depth: int = 1000) -> DataFrame:
    """Edges into the tagged pipelines and every edge downstream of them, followed to the
    end (cycles end the walk); ``is_active`` is ignored and sentinel edges count."""
    names = tagged_pipelines(dags, tags, split_tags)
    e = edges.select("dependency_dag_name", "dag_name")
    seed = e.join(names, "dag_name", "left_semi")
    return downstream_edges(seed, e, max_depth=max_depth).select("dependency_dag_name", "dag_name")


def lineage_endpoints(dags: DataFrame, lineage: DataFrame) -> DataFrame:
    """Heads (right after the start sentinel, one row per element of each registered tag
    list, split on commas without trimming) and tails (right before the stop sentinel)."""
    heads = lineage.where(F.col("dependency_dag_name") == START_SENTINEL).select("dag_name").distinct()
    tagged = heads.join(dags.select("dag_name", "tag"), "dag_name", "inner")
    head_rows = tagged.select(F.lit("head").alias("kind"), F.explode_outer(F.split("tag", ",")).alias("tag"), "dag_name")
    tails = lineage.where(F.col("dag_name") == STOP_SENTINEL).select(
        F.lit("tail").alias("kind"), F.lit(None).cast("string").alias("tag"),
        F.col("dependency_dag_name").alias("dag_name"))
    return head_rows.unionByName(tails).distinct()


def overdue_runs(job_runs: DataFrame, as_of, intervals: DataFrame | None = None,
                 default_interval: int = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """Open job runs strictly past start + allowed interval (seconds; per job from
    ``intervals(job_name, interval_seconds)``, default 3600)."""
    now = ts_literal(as_of)
    runs = job_runs.where(F.col("job_status").isin(*OPEN_JOB_STATES) & F.col("job_start_date").isNotNull())
    if intervals is not None:
        iv = intervals.groupBy("job_name").agg(F.max("interval_seconds").alias("_iv"))
        runs = runs.join(_small(iv), "job_name", "left")
        interval = F.coalesce(F.col("_iv"), F.lit(default_interval))
    else:
        interval = F.lit(default_interval)
    deadline = add_seconds("job_start_date", interval)
    out = runs.select("id", "job_name", "job_status", "job_start_date", deadline.alias("deadline"))
    out = out.where(now > F.col("deadline"))
    return out.select("id", "job_name", "job_status", "job_start_date", "deadline",
                      seconds_between(F.col("deadline"), now).alias("overdue_seconds"))


def _run_order(start: str = "job_start_date", tie: str = "id") -> Column:
    return F.struct(F.col(start).isNull().alias("_f"), F.col(start).alias("_s"), F.col(tie).alias("_i"))


def retry_candidates(job_runs: DataFrame, limits: DataFrame | None = None,
                     default_limit: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Jobs whose latest run failed, timed out or erred and whose retries so far
    (consecutive failures from the latest backwards, minus one) are below the limit
    (per job from ``limits(job_name, max_retries)``, default 1). STOPPED is final.

    Aggregates only: the latest run and the latest non-failure run of each job are
    ``max_by`` results; the failure streak is the number of runs ordered after that
    non-failure run.
    """
    runs = job_runs.where(F.col("job_name").isNotNull()).withColumn("_o", _run_order())
    failure = F.col("job_status").isin(*FAILED_JOB_STATES)
    per_job = runs.groupBy("job_name").agg(
        F.max_by(F.struct("id", "dag_name", "task_name", "job_status"), F.col("_o")).alias("_latest"),
        F.max(F.when(~F.coalesce(failure, F.lit(False)), F.col("_o"))).alias("_last_ok"))
    candidates = materialize(per_job.where(F.col("_latest.job_status").isin(*FAILED_JOB_STATES)))
    streak = (runs.select("job_name", "_o")
              .join(candidates.select("job_name", "_last_ok"), "job_name")
              .where(F.col("_last_ok").isNull() | (F.col("_o") > F.col("_last_ok")))
              .groupBy("job_name").agg(F.count(F.lit(1)).alias("_k")))
    out = candidates.join(streak, "job_name")
    if limits is not None:
        lim = limits.groupBy("job_name").agg(F.max("max_retries").alias("_lim"))
        out = out.join(_small(lim), "job_name", "left")
        limit = F.coalesce(F.col("_lim"), F.lit(default_limit))
    else:
        limit = F.lit(default_limit)
    retries = (F.col("_k") - 1).cast("int")
    return out.where(retries < limit).select(
        "job_name", F.col("_latest.id").alias("id"), F.col("_latest.dag_name").alias("dag_name"),
        F.col("_latest.task_name").alias("task_name"), F.col("_latest.job_status").alias("job_status"),
        retries.alias("retries"))


def job_parameters(params: DataFrame) -> DataFrame:
    """Folds each job's active (``is_active = 'Y'``) key/value rows into one map; of rows
    with the same key the newest (largest ``params_id``) wins. Also returns the map as
    JSON with sorted keys for display and comparison."""
    active = params.where(F.col("is_active") == "Y").where(F.col("param_name").isNotNull())
    newest = latest_per_key(active.select("params_id", "job_name", "param_name", "param_value"),
                            ["job_name", "param_name"], "params_id", [], nulls_first=False)
    folded = newest.groupBy("job_name").agg(
        F.sort_array(F.collect_list(F.struct("param_name", "param_value"))).alias("_entries"))
    params_map = F.map_from_entries("_entries")
    return folded.select("job_name", params_map.alias("params"), F.to_json(params_map).alias("params_json"),
                         F.size("_entries").cast("int").alias("param_count"))


def supersede_runs(runs: DataFrame, started: DataFrame, as_of) -> DataFrame:
    """On a pipeline start: its running rows (any case) become FORCE_SUCCESS with end and
    update time ``as_of``, and one new RUNNING row per started pipeline is appended with
    ids continuing after the largest existing id, in pipeline-name order."""
    now = ts_literal(as_of)
    names = started.select("dag_name").where(F.col("dag_name").isNotNull()).distinct()
    marked = runs.join(names.withColumn("_st", F.lit(True)), "dag_name", "left")
    closing = F.col("_st").isNotNull() & eq_ignore_case("status", "running")
    closed = update_where(marked, closing, {"status": F.lit("FORCE_SUCCESS"), "end_date": now,
                                            "last_update_date": now}).select(*runs.columns)
    max_id = runs.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    new_rows = names.select(
        F.lit(None).cast("long").alias("id"), "dag_name", now.alias("execution_date"), now.alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"), F.lit(None).cast("string").alias("run_id"),
        F.lit("RUNNING").alias("status"), F.lit(None).cast("string").alias("run_type"),
        now.alias("insert_date"), now.alias("last_update_date"))
    numbered = assign_ids(new_rows, max_id, [F.col("dag_name").asc()])
    return closed.unionByName(numbered.select(*runs.columns))


def enrich_run_events(events: DataFrame, jobs: DataFrame, tasks: DataFrame, dags: DataFrame) -> DataFrame:
    """Job-run events turned into log rows that carry their task and pipeline, one for each event.

    A job or task registered more than once counts as last registered (greatest id). An event of
    an unknown job, task or pipeline yields no row.
    """
    j = jobs.groupBy("job_name").agg(F.max_by(F.struct("task_name", "job_type"), "job_id").alias("_job"))
    t = tasks.groupBy("task_name").agg(F.max_by("dag_name", "task_id").alias("dag_name"))
    chain = (j.select("job_name", "_job.*").join(t, "task_name").join(dags.select("dag_name").distinct(), "dag_name"))
    out = events.select("id", "job_name", "run_id", "job_start_date", "job_end_date", "job_status").join(
        _small(chain), "job_name", "inner")
    return out.select("id", "dag_name", "task_name", "job_name", "job_type", "run_id", "job_start_date",
                      "job_end_date", "job_status", F.col("job_start_date").alias("insert_date"),
                      F.coalesce("job_end_date", "job_start_date").alias("last_update_date"))


SUCCESS_SPELLINGS = ("success", "succeeded")


def status_messages(runs: DataFrame, templates: DataFrame) -> DataFrame:
    """Notification text for each pipeline whose latest run (by ``last_update_date``)
    succeeded (SUCCESS or SUCCEEDED, any case) or failed: header and body of the active
    template of that type, with ``{dag_name}`` replaced by the pipeline's name."""
    latest = latest_runs(runs.select("dag_name", "status", "last_update_date", "id"), by="last_update_date")
    lower = F.lower(F.col("status"))
    kind = F.when(lower.isin(*SUCCESS_SPELLINGS), F.lit("SUCCESS")).when(lower == "failed", F.lit("FAILED"))
    typed = latest.select("dag_name", "status", kind.alias("email_type")).where(F.col("email_type").isNotNull())
    active = templates.where(F.col("is_active") == "Y").select("email_type", "email_header", "email_body")
    out = typed.join(_small(active), "email_type", "inner")
    return out.select("dag_name", "status", "email_header",
                      F.replace(F.col("email_body"), F.lit("{dag_name}"), F.col("dag_name")).alias("email_body"))


def close_stale_runs(job_runs: DataFrame, as_of) -> DataFrame:
    """Open job runs that started more than a day before ``as_of`` become STOPPED with end
    and update time ``as_of``; every other row is unchanged."""
    now = ts_literal(as_of)
    stale = F.col("job_status").isin(*OPEN_JOB_STATES) & (F.col("job_start_date") < now - F.expr("INTERVAL 1 DAY"))
    return update_where(job_runs, stale, {"job_status": F.lit("STOPPED"), "job_end_date": now,
                                          "last_update_date": now})


def update_latest_runs(runs: DataFrame, pipelines: DataFrame, status: str, as_of) -> DataFrame:
    """Sets status, end and update time of each chosen pipeline's runs at its greatest
    start time (ties included)."""
    now = ts_literal(as_of)
    return update_latest(runs, ["dag_name"], "start_date",
                         {"status": F.lit(status), "end_date": now, "last_update_date": now},
                         selected=pipelines.select("dag_name"))


def delete_run_rows(job_runs: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Removes the job-log rows of the given run ids (exact); NULL run ids stay."""
    return delete_keys(job_runs, "run_id", run_ids, "run_id")


ID_ORDER = ("insert_date", "job_name", "run_id", "job_start_date")


def assign_run_ids(existing: DataFrame, new: DataFrame, order: Sequence[str] = ID_ORDER) -> DataFrame:
    """New job-log rows with ids ``M+1 .. M+n`` after the largest existing id ``M``,
    increasing in ``order`` (NULLs first)."""
    max_id = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    cols = [c for c in new.columns if c != "id"]
    numbered = assign_ids(new.select(*cols), max_id, [F.col(c).asc_nulls_first() for c in order])
    return numbered.select("id", *cols)


LOAD_EVENT_COLUMNS = ("category_type", "sp_name", "batchno", "event_time", "status", "message")
FAILED_LOAD = "Failed"


def load_audit(load_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Process log and error log of mart loads.

    ``load_events`` has one row per recorded step event (``category_type, sp_name,
    batchno, event_time, status, message``). The process log has one row per category,
    step and batch: first and last event time, and the status and message of the last
    event (ties by the larger status text, then the larger message). The error log holds
    the batches whose last status is 'Failed', with the message as ``error_message``.
    Aggregates only, so a busy step is reduced map-side.
    """
    last = F.struct(F.col("event_time").isNotNull().alias("_t"), F.col("event_time").alias("_e"),
                    F.col("status").alias("_s"), F.col("message").alias("_m"))
    log = (load_events.groupBy("category_type", "sp_name", "batchno")
           .agg(F.min("event_time").alias("start_timestampt"), F.max("event_time").alias("end_timestampt"),
                F.max_by(F.struct("status", "message"), last).alias("_last"))
           .select("category_type", "sp_name", F.col("batchno").cast("long").alias("batchno"), "start_timestampt",
                   "end_timestampt", F.col("_last.status").alias("status"), F.col("_last.message").alias("message")))
    errors = log.where(F.col("status") == F.lit(FAILED_LOAD)).withColumnRenamed("message", "error_message")
    return log, errors


def failure_impact(edges: DataFrame, runs: DataFrame) -> DataFrame:
    """Every pipeline that a failed one holds up, directly or through others, and how many steps away.

    Failed pipelines are those whose latest run failed. Only active dependencies count, and the
    sentinels are no pipelines.
    """
    failed = latest_runs(runs.select("dag_name", "execution_date", "status", "id")).where(eq_ignore_case("status", "failed"))
    ends = [START_SENTINEL, STOP_SENTINEL]
    active = edges.where((F.col("is_active") == "Y") & ~F.col("dag_name").isin(ends) & ~F.col("dependency_dag_name").isin(ends))
    return shortest_hops(failed.select("dag_name"), active).select(
        F.col("source").alias("failed_dag"), F.col("node").alias("dag_name"), "hops")


QUANTILES = (50, 90, 95, 99)


def job_duration_profile(job_runs: DataFrame) -> DataFrame:
    """Number of runs of each job and exact quantiles of their durations, to size its timeout.

    A quantile is the smallest duration that at least so many per cent of the timed runs do not
    exceed. Runs are counted by second first. That finds the second that holds the quantile, and
    only its durations are ranked, so a task never ranks more than a job's distinct seconds or the
    distinct values within one second, however often the job ran.
    """
    named = job_runs.where(F.col("job_name").isNotNull())
    counted = materialize(named.groupBy("job_name", "duration").agg(F.count("*").alias("n"))
                          .withColumn("second", F.floor("duration")))
    timed = F.col("duration").isNotNull()
    totals = counted.groupBy("job_name").agg(
        F.sum("n").alias("runs"), F.coalesce(F.sum(F.when(timed, F.col("n"))), F.lit(0)).alias("timed_runs"),
        F.max("duration").alias("max_duration"))

    seconds = counted.where(timed).groupBy("job_name", "second").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("job_name").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    share = F.explode(F.array(*(F.lit(q) for q in QUANTILES)))
    wanted = (seconds.withColumn("below", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .join(totals.select("job_name", "timed_runs"), "job_name").select("*", share.alias("share"))
              .withColumn("place", F.expr("(share * timed_runs + 99) div 100 - below")).where("place between 1 and n")
              .select("job_name", "second", "share", "place"))
    up_to = Window.partitionBy("job_name", "second").orderBy("duration")
    ranked = (counted.join(wanted.select("job_name", "second").distinct(), ["job_name", "second"], "left_semi")
              .withColumn("up_to", F.sum("n").over(up_to)))
    found = ranked.join(wanted, ["job_name", "second"]).where("up_to >= place").groupBy("job_name").agg(
        *(F.min(F.when(F.col("share") == q, F.col("duration"))).alias(f"p{q}") for q in QUANTILES))
    return totals.join(found, "job_name", "left").select(
        "job_name", "runs", "timed_runs", *(f"p{q}" for q in QUANTILES), "max_duration")


def load_errors(job_runs: DataFrame) -> DataFrame:
    """Error-log rows of the hourly batches that ended with a failed job.

    A batch is a task's runs that started in one clock hour. It failed if the last run of any of its
    jobs did; ``error_message`` names those jobs. Runs without a pipeline, task, job or start don't count.
    """
    start = F.col("job_start_date")
    hour = F.translate(F.substring(start.cast("string"), 1, 13), "- ", "")
    runs = job_runs.dropna(subset=["dag_name", "task_name", "job_name", "job_start_date"]).withColumn(
        "batchno", F.concat(hour, F.lit("0000")).cast("long"))
    per_job = runs.groupBy("dag_name", "task_name", "batchno", "job_name").agg(
        F.min(start).alias("start"), F.max("job_end_date").alias("end"), F.max_by(F.struct("job_status"), F.struct(start, "id")).alias("last"))
    failed = F.upper("last.job_status").isin(*FAILED_JOB_STATES)
    batches = per_job.groupBy("dag_name", "task_name", "batchno").agg(
        F.min("start").alias("start_timestampt"), F.max("end").alias("end_timestampt"),
        F.array_sort(F.collect_set(F.when(failed, F.col("job_name")))).alias("failed"))
    return batches.where(F.size("failed") > 0).select(
        F.col("dag_name").alias("category_type"), F.col("task_name").alias("sp_name"), "batchno", "start_timestampt", "end_timestampt",
        F.lit(FAILED_LOAD).alias("status"), F.concat(F.lit("Failed jobs: "), F.concat_ws(", ", "failed")).alias("error_message"))
