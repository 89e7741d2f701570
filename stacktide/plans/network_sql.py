"""DuckDB reference SQL for the co-occurrence queries with exact results."""

from stacktide.plans.shared_sql import MENTIONS, RECENT_COUNTS, MOMENTUM_SCORE

REPO_TOOLS = f"""(
    SELECT *, count(*) OVER (PARTITION BY tool) AS sets, count(DISTINCT repo_name) OVER () AS all_sets
    FROM (SELECT DISTINCT repo_name, tool FROM {MENTIONS} WHERE repo_name IS NOT NULL))"""

TOOL_PAIRS = f"""
WITH members AS (FROM {REPO_TOOLS})
SELECT a.tool AS tool_a, b.tool AS tool_b, count(*) AS repos,
       repos / (a.sets + b.sets - repos) AS jaccard,
       repos::DOUBLE * a.all_sets / (a.sets::DOUBLE * b.sets) AS lift
FROM members a JOIN members b ON a.repo_name = b.repo_name AND a.tool < b.tool
GROUP BY a.tool, b.tool, a.sets, b.sets, a.all_sets HAVING repos >= 3"""


def _extend_stacks_sql(stacks: str) -> str:
    """Build SQL that extends `stacks` by one tool, keeping occurrences of those that meet minimum support."""
    return f"""(
    SELECT repo_name, s.tools || [m.tool] AS tools, s.all_sets
    FROM {stacks} s JOIN members m USING (repo_name) WHERE m.tool > s.tools[-1]
    QUALIFY count(*) OVER (PARTITION BY s.tools, m.tool) * 500 >= greatest(1500, s.all_sets))"""


FREQUENT_TOOL_STACKS = f"""
WITH members AS (FROM {REPO_TOOLS}),
ones AS (SELECT repo_name, [tool] AS tools, all_sets FROM members),
twos AS {_extend_stacks_sql("ones")}, threes AS {_extend_stacks_sql("twos")}, fours AS {_extend_stacks_sql("threes")}
SELECT array_to_string(tools, '|') AS stack, len(tools)::INT AS size, count(*) AS repos,
       repos / all_sets AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY tools, all_sets"""

TOOL_ECOSYSTEMS = f"""
WITH RECURSIVE strong AS MATERIALIZED (FROM ({TOOL_PAIRS}) WHERE jaccard >= 0.1::DOUBLE),
links AS (SELECT tool_a AS tool, tool_b AS other FROM strong UNION SELECT tool_b, tool_a FROM strong),
reached(tool, origin) AS (
    SELECT tool, tool FROM links
    UNION SELECT other, origin FROM reached JOIN links USING (tool) WHERE origin < other
), grouped AS (SELECT tool, min(origin) AS ecosystem FROM reached GROUP BY tool)
FROM grouped JOIN (
    SELECT ecosystem, count(DISTINCT tool) AS members, {RECENT_COUNTS}, {MOMENTUM_SCORE} AS momentum_score
    FROM grouped JOIN {MENTIONS} USING (tool) GROUP BY ecosystem
) USING (ecosystem)"""
