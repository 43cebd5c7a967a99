"""URL allowlisting and blocklisting by host and path rules, using a sort-merge range join.

With its labels reversed, a host's key is a prefix of the keys of all its subdomains, and keys that
share a prefix form an interval in sort order. Rules and URLs are sorted together, and a sweep line
maintains a stack of open intervals. Neither side is broadcast, so the rule table can be arbitrarily
large. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    inline,
    last,
    left,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    xxhash64,
)

from playledger.llm.frames import Workspace, array_literal, lasting, search_sorted
from playledger.operators.joins import join_salted, quoted
from playledger.session import get_shuffle_partitions

VERDICTS = ("allow", "block")
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Sample size and maximum sampled key length for choosing range partition boundaries.
SAMPLES_PER_TASK, SAMPLE_CHARACTERS = 32, 1_000


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters
    lowercased. The path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is
    null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match takes precedence, with
    ties going to the longer host, then to "block". If no rule matches, ``rule`` is null and the
    verdict is ``default``. A null path is treated as empty, and rules with no host or an unknown
    verdict are ignored. Each input row produces one output row, even with duplicate rows or rules.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    parsed = with_host_and_path(pages).drop("rule", "verdict")
    with Workspace(pages.sparkSession) as workspace:
        distinct_urls = workspace.save(parsed.select("host", "path").distinct())
        matches = lasting(
            _match_rules(distinct_urls, workspace.save(_clean_rules(rules)), workspace)
        )
    # Force a sort-merge join: matches grow with the input, and compression understates their size.
    return join_salted(parsed, matches.hint("merge"), ["host", "path"], "left").select(
        *map(quoted, parsed.columns),
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path`` columns, as described in ``apply_url_rules``."""
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return pages.withColumns({"host": _lower_ascii(host), "path": path})


def join_on_prefix(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row's ``probe`` to the ``entry`` of every prefix that matches its ``key``.

    Keys must be unique in ``prefixes`` and should be unique in ``probes``. Keys are
    range-partitioned, one partition (``slab``) per task, and each interval is replicated to every
    partition it overlaps.
    """
    split_points = _range_boundaries(probes.select("key").union(prefixes.select("key")))
    boundaries = array_literal(split_points, "string").cast("array<binary>")

    def get_partition_id(position: Column) -> Column:
        return search_sorted(position, boundaries, len(split_points))

    # 0xFF never occurs in UTF-8, so appending it gives an upper bound for all keys with the prefix.
    binary_key = col("key").cast("binary")
    upper_bound = concat(binary_key, lit(b"\xff"))
    endpoints = array(
        struct(binary_key.alias("position"), lit(1).alias("push")),
        struct(upper_bound.alias("position"), lit(-1).alias("push")),
    )
    partition_ids = explode(
        sequence(get_partition_id(binary_key), get_partition_id(upper_bound))
    )
    interval_events = prefixes.withColumn("slab", partition_ids).select(
        "slab", "entry", inline(endpoints)
    )
    probe_events = probes.select(
        get_partition_id(binary_key).alias("slab"),
        binary_key.alias("position"),
        lit(0).alias("push"),
        "probe",
    )

    sweep_window = Window.partitionBy("slab").orderBy("position", desc("push"))
    sweep_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth = F.sum("push").over(sweep_window).cast("int")
    max_depth = (
        interval_events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    # Each level of the stack holds the entry that was last pushed to that depth.
    stack_levels = [
        last(expr(f"if(push = 1 AND depth = {level}, entry, NULL)"), True).over(
            sweep_window
        )
        for level in range(1, max_depth + 1)
    ]
    return (
        interval_events.unionByName(probe_events, allowMissingColumns=True)
        .repartitionById(len(split_points) + 1, "slab")
        .withColumn("depth", depth)
        .withColumn("stack", F.slice(array(*stack_levels), 1, col("depth")))
        .where("push = 0")
        .select("probe", explode("stack").alias("entry"))
    )


def _match_rules(urls: DataFrame, rules: DataFrame, workspace: Workspace) -> DataFrame:
    """Find each URL's best matching rule, if any, with a prefix join on host and then on path."""
    # Append the rest of the URL to keep keys unique and spread hot hosts or paths over partitions.
    host_probes = urls.select(
        concat(_host_key("host"), lit("/"), "path").alias("key"),
        struct("host", "path").alias("probe"),
    )
    domain_prefixes = rules.selectExpr("domain AS key", "domain AS entry").distinct()
    path_probes = join_on_prefix(host_probes, domain_prefixes).selectExpr(
        "concat(entry, '/', probe.path, '?', probe.host) AS key", "probe"
    )
    path_prefixes = rules.selectExpr(
        "concat(domain, '/', path) AS key",
        "struct(length(host || path), length(host), host || path AS rule, verdict) AS entry",
    )
    matches = join_on_prefix(workspace.save(path_probes), path_prefixes)
    best_matches = matches.groupBy("probe.host", "probe.path").agg(
        F.max("entry").alias("entry")
    )
    return best_matches.select("host", "path", "entry.rule", "entry.verdict")


def _clean_rules(rules: DataFrame) -> DataFrame:
    """Normalise rules, drop invalid or unmatchable ones, and deduplicate by host and path."""
    return (
        rules.select(
            _lower_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        )
        .where(col("verdict").isin(*VERDICTS))
        .where("host NOT RLIKE '[/?#]' AND path NOT RLIKE '[?#]'")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("domain", _host_key("host"))
    )


def _range_boundaries(keys: DataFrame) -> list[str]:
    """Sample boundaries for roughly equal range partitions. They never affect the join result."""
    num_partitions = get_shuffle_partitions(keys.sparkSession)
    truncated_keys = keys.select(
        xxhash64("key").alias("lot"), left("key", lit(SAMPLE_CHARACTERS))
    )
    sample = sorted(
        key
        for _, key in truncated_keys.orderBy("lot").take(
            num_partitions * SAMPLES_PER_TASK
        )
    )
    return sorted(
        {
            sample[len(sample) * i // num_partitions]
            for i in range(1, num_partitions)
            if sample
        }
    )


def _host_key(host_col: str) -> Column:
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _lower_ascii(text: Column) -> Column:
    return translate(text, UPPER_CASE, UPPER_CASE.lower())
