"""DuckDB common table expressions (CTEs) shared by the queries' SQL specifications.

They follow the definitions as directly as SQL allows and use none of the library's optimisations.
"""

from __future__ import annotations

STATEMENTS = """
statements AS (SELECT * FROM triples WHERE s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL)"""

_IRI = r"<[^<>\s\v]*>"
_BLANK_NODE = r'_:[^\s\v<>".#]+(?:\.+[^\s\v<>".#]+)*'
_LITERAL = rf'"(?:[^"\\]|\\.)*"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^{_IRI})?'
_WHITESPACE = r"[\s\v]*"
_LINE = (
    rf"(?s)^{_WHITESPACE}({_IRI}|{_BLANK_NODE}){_WHITESPACE}({_IRI}){_WHITESPACE}({_IRI}|{_BLANK_NODE}|{_LITERAL})"
    rf"{_WHITESPACE}\.{_WHITESPACE}(?:#.*)?$"
)
_UNICODE_ESCAPE = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_CODE_POINT = "try_cast('0x' || t[3:] AS BIGINT)"
_IS_VALID_UNICODE_ESCAPE = (
    f"regexp_full_match(t, '{_UNICODE_ESCAPE}') AND {_CODE_POINT} <= 1114111 "
    f"AND {_CODE_POINT} NOT BETWEEN 55296 AND 57343"
)


def _canonical_iri(iri_expr: str) -> str:
    return rf"""array_to_string(list_transform(
        regexp_extract_all({iri_expr}, '{_UNICODE_ESCAPE}|[^\\]+|\\'),
        lambda t: CASE WHEN NOT coalesce({_IS_VALID_UNICODE_ESCAPE} AND {_CODE_POINT} > 32, false) THEN t
                       WHEN contains('<>"{{}}|^`\', chr({_CODE_POINT}::INT)) THEN t
                       ELSE chr({_CODE_POINT}::INT) END), '')"""


def _canonical_lexical_form(lexical_expr: str) -> str:
    decoded = rf"""array_to_string(list_transform(
        regexp_extract_all({lexical_expr}, '(?s){_UNICODE_ESCAPE}|\\.|[^\\]+'),
        lambda t: CASE WHEN {_IS_VALID_UNICODE_ESCAPE} THEN chr({_CODE_POINT}::INT)
                       WHEN t = '\t' THEN chr(9) WHEN t = '\b' THEN chr(8)
                       WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13)
                       WHEN t = '\f' THEN chr(12) WHEN t IN ('\"', '\''', '\\') THEN t[2:]
                       ELSE t END), '')"""
    escaped = rf"""replace(replace(coalesce({decoded}, ''), '\', '\\'), '"', '\"')"""
    return rf"replace(replace({escaped}, chr(10), '\n'), chr(13), '\r')"


def parsed_lines_cte(relation: str) -> str:
    """Build the ``parsed`` CTE: a relation's lines with their ``class`` and canonical terms."""
    return rf"""
matched AS (
    SELECT *, regexp_extract(line, '{_LINE}', ['s', 'p', 'o']) AS raw FROM {relation}),
cut AS (
    SELECT *, regexp_extract(raw.o, '(?s)^"((?:[^"\\]|\\.)*)"(.*)$', ['body', 'suffix']) AS part
    FROM matched),
parsed AS MATERIALIZED (
    SELECT * EXCLUDE (raw, part),
           CASE WHEN regexp_matches(line, '^{_WHITESPACE}(#|$)') THEN 'skipped'
                WHEN raw.s <> '' THEN 'valid' ELSE 'malformed' END AS class,
           CASE WHEN raw.s[1] = '<' THEN {_canonical_iri("raw.s")} ELSE raw.s END AS s,
           {_canonical_iri("raw.p")} AS p,
           CASE WHEN raw.o[1] = '<' THEN {_canonical_iri("raw.o")}
                WHEN raw.o[1] = '"' THEN concat('"', {_canonical_lexical_form("part.body")}, '"',
                    if(ends_with(part.suffix, 'XMLSchema#string>'), '', {_canonical_iri("part.suffix")}))
                ELSE raw.o END AS o
    FROM cut)"""


DUMP = f"""{parsed_lines_cte("nt_lines")},
dump AS (SELECT file_name, s, p, o FROM parsed WHERE class = 'valid')"""

EXPORT = r"""
export_cells AS MATERIALIZED (
    SELECT folder, i, j, sum(val) AS val, count(*) AS n_lines
    FROM (SELECT *, try_cast(split_part(line, ',', 1) AS BIGINT) AS i,
                 try_cast(split_part(line, ',', 2) AS BIGINT) AS j,
                 try_cast(split_part(line, ',', 3) AS DOUBLE) AS val FROM export_lines)
    WHERE folder IN ('matrices/w', 'matrices/f') AND isfinite(val) AND regexp_full_match(
        line, '[0-9]{1,18},[0-9]{1,18},-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?(,.*)?')
    GROUP BY ALL),
w AS (SELECT i, j, val FROM export_cells WHERE folder = 'matrices/w'),
f AS (SELECT i, j, val FROM export_cells WHERE folder = 'matrices/f'),
export_labels AS (
    SELECT folder, if(folder = 'entities/triples', 'triple', 'term') AS kind,
           try_cast(split_part(line, ',', 1) AS BIGINT) AS id,
           regexp_replace(line, '^[0-9]+,', '') AS label, count(*) AS n_lines
    FROM export_lines
    WHERE folder IN ('entities/entities', 'entities/triples')
      AND regexp_matches(line, '^[0-9]{1,18},')
    GROUP BY ALL)"""

VALID_CHANGES = """
valid_changes AS (
    SELECT DISTINCT * FROM triple_changes
    WHERE op IN ('add', 'delete') AND changed_at IS NOT NULL
      AND s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL)"""

CHANGED_TRIPLES = f"""{STATEMENTS}, {VALID_CHANGES},
decisions AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY s, p, o ORDER BY changed_at DESC, change_id DESC) = 1),
changed AS (
    SELECT s, p, o, NULL::BIGINT AS change_id FROM statements ANTI JOIN decisions USING (s, p, o)
    UNION ALL SELECT s, p, o, change_id FROM decisions WHERE op = 'add')"""

STORED_SCORES = """
vectors AS (
    SELECT run_no, term_id, sum(score) AS score FROM term_scores WHERE isfinite(score)
    GROUP BY ALL),
named AS (SELECT run_no, term, score FROM vectors JOIN term_dictionary USING (term_id)),
latest AS (SELECT term, score FROM named WHERE run_no = (SELECT max(run_no) FROM term_scores))"""


def weights(relation: str) -> str:
    """Build the ``weights`` CTE: the W and F matrix entries of each triple-term pair."""
    return f"""
incidence AS (
    SELECT s, p, o, term, count(*) AS c
    FROM (SELECT s, p, o, unnest([s, p, o]) AS term FROM {relation}) GROUP BY ALL),
weights AS (
    SELECT s, p, o, term, (sum(c) OVER (PARTITION BY s, p, o) // 3)::BIGINT AS copies,
           c / sum(c) OVER (PARTITION BY s, p, o) AS w, c / sum(c) OVER (PARTITION BY term) AS f
    FROM incidence)"""


def round_score(score_expr: str) -> str:
    """Build SQL that rounds a score to nine significant digits, the precision used for ties."""
    return f"printf('%.8e', {score_expr})::DOUBLE"


def graph_ctes(triples_query: str = "SELECT 0 AS g, s, p, o FROM statements") -> str:
    """Build CTEs for the triples, terms, sizes and transitions of one graph per value of ``g``."""
    return f"""
facts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS fact
    FROM (SELECT g, s, p, o, count(*) AS copies FROM ({triples_query}) GROUP BY ALL)),
filled AS (SELECT g, fact, copies, unnest([s, p, o]) AS term FROM facts),
terms AS MATERIALIZED (
    SELECT *, row_number() OVER () AS node
    FROM (SELECT g, term, sum(copies)::DOUBLE AS degree FROM filled GROUP BY ALL)),
slots AS MATERIALIZED (
    SELECT fact, node, copies / degree AS share FROM filled JOIN terms USING (g, term)),
sizes AS (
    SELECT * FROM (SELECT g, count(*)::DOUBLE AS t FROM facts GROUP BY g)
    JOIN (SELECT g, count(*)::DOUBLE AS n FROM terms GROUP BY g) USING (g)),
moves AS MATERIALIZED (
    SELECT a.node AS src, b.node AS dst, sum(a.share / 3) AS weight
    FROM slots a JOIN slots b USING (fact) GROUP BY ALL)"""


def iteration_ctes(name: str, nodes_query: str, edges_query: str) -> str:
    """Build the ``<name>_steps`` and final ``<name>`` CTEs of a damped power iteration.

    ``nodes_query`` selects ``(g, node, start, restart, damping)``, and ``edges_query`` selects
    ``(src, dst, weight)``. Convergence is checked per ``g``. A zero-weight self-loop on every node
    makes its previous score available to the next iteration.
    """
    return f"""
{name}_nodes (g, node, start, restart, damping) AS MATERIALIZED ({nodes_query}),
{name}_links (src, dst, weight) AS MATERIALIZED (
    {edges_query} UNION ALL SELECT node, node, 0 FROM {name}_nodes),
{name}_steps (g, k, node, score, previous, delta) AS (
    SELECT g, 0, node, start::DOUBLE, 0::DOUBLE, 1::DOUBLE FROM {name}_nodes
    UNION ALL
    SELECT g, k, node, score, previous, sqrt(sum((score - previous) ^ 2) OVER (PARTITION BY g))
    FROM (SELECT g, k, node, restart + damping * received AS score, previous
          FROM (SELECT k + 1 AS k, dst AS node, sum(weight * score) AS received,
                       max(score) FILTER (src = dst) AS previous
                FROM {name}_steps JOIN {name}_links ON node = src
                WHERE delta > 0.001 AND k < 1000 GROUP BY 1, 2)
          JOIN {name}_nodes USING (node))),
{name} AS MATERIALIZED (SELECT * FROM {name}_steps WHERE delta <= 0.001 OR k = 1000)"""


def walk(damping: str = "0.85") -> str:
    """Build the ``walk``, ``walk_terms`` and ``walk_facts`` CTEs on top of ``graph_ctes``."""
    nodes_query = f"""
        SELECT g, node, t / (n * (t + n)), (1 - ({damping})::DOUBLE) / n, ({damping})::DOUBLE
        FROM terms JOIN sizes USING (g)"""
    return f"""{iteration_ctes("walk", nodes_query, "SELECT * FROM moves")},
walk_terms AS (SELECT g, term, score, k FROM walk JOIN terms USING (g, node)),
walk_facts AS MATERIALIZED (
    SELECT s, p, o, copies, score FROM facts JOIN (
        SELECT fact, sum(share * score) AS score FROM slots JOIN walk USING (node) GROUP BY fact
    ) USING (fact))"""


GRAPH = f"{STATEMENTS}, {graph_ctes()}"
WALK = f"{GRAPH}, {walk()}"

# Triple nodes have negative ids.
PAGERANK = iteration_ctes(
    "pagerank",
    """SELECT g, node, t / (n * (t + n)), 0.15 / n, 0.85::DOUBLE
       FROM (SELECT g, node FROM terms UNION ALL SELECT g, -fact FROM facts)
       JOIN sizes USING (g)""",
    "SELECT node, -fact, share FROM slots UNION ALL SELECT -fact, node, 1 / 3 FROM slots",
)

_EXPORT_PAGERANK = iteration_ctes(
    "pagerank",
    """SELECT 0, node, (SELECT t / (n * (t + n)) FROM sizes), (SELECT 0.15 / n FROM sizes),
              0.85::DOUBLE
       FROM (SELECT DISTINCT unnest([src, dst]) AS node FROM hops)""",
    "SELECT * FROM hops",
)

RANKED_EXPORT = f"""{EXPORT},
sizes AS (SELECT (SELECT max(i) + 1 FROM w)::DOUBLE AS t, (SELECT max(i) + 1 FROM f)::DOUBLE AS n),
hops (src, dst, val) AS (SELECT -1 - i, j, val FROM w UNION ALL SELECT i, -1 - j, val FROM f),
{_EXPORT_PAGERANK}"""

IS_SALIENT = "score > (SELECT favg(score) FROM walk_facts) * (1 + 1e-12)"
