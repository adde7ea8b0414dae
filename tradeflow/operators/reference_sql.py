"""Reference SQL (DuckDB dialect) for the generic chart operators.

Each builder returns the SQL of one operator over a row source given as SQL; query
modules use them to state what their chart tables return, and tests compare the Spark
operators with it.
"""

from __future__ import annotations


def _by(by: tuple[str, ...], prefix: str = "") -> str:
    return "".join(f'{prefix}"{b}", ' for b in by)


def _on(by: tuple[str, ...], a: str, b: str, extra: tuple[str, ...] = ()) -> str:
    terms = [f'{a}."{c}" IS NOT DISTINCT FROM {b}."{c}"' for c in (*by, *extra)]
    return " AND ".join(terms) if terms else "TRUE"


def series_sql(
    rows: str,
    category: str,
    *,
    by: tuple[str, ...] = (),
    cutoff: float | None = None,
    stacked: bool = True,
    ctes: str = "",
) -> str:
    """``(*by, year, category, value)`` per the stacked/cutoff rules of the series charts."""
    head = f"WITH {ctes + ', ' if ctes else ''}r AS ({rows}),\n"
    cells = (
        f"cells AS (SELECT {_by(by)}year, CAST({category} AS VARCHAR) AS category, "
        f"sum(consumption_live_t) AS value FROM r GROUP BY {_by(by)}year, CAST({category} AS VARCHAR)),\n"
        f"tots AS (SELECT {_by(by)}sum(value) AS tot, min(year) AS lo, max(year) AS hi FROM cells"
        f"{' GROUP BY ' + ', '.join(f'"{b}"' for b in by) if by else ''}),\n"
        f"cats AS (SELECT {_by(by)}category, sum(value) AS ct FROM cells GROUP BY {_by(by)}category),\n"
    )
    label = f"CASE WHEN c.ct < {cutoff} * t.tot THEN 'Other' ELSE c.category END" if cutoff is not None else "c.category"
    lab = (
        f"lab AS (SELECT {_by(by, 'c.')}c.category, {label} AS label, t.lo, t.hi "
        f"FROM cats c JOIN tots t ON {_on(by, 'c', 't')}),\n"
        f"relab AS (SELECT {_by(by, 'x.')}x.year, l.label AS category, sum(x.value) AS value FROM cells x "
        f"JOIN lab l ON {_on(by, 'x', 'l', ('category',))} GROUP BY {_by(by, 'x.')}x.year, l.label)"
    )
    if not stacked:
        return head + cells + lab + f"\nSELECT {_by(by)}year, category, value FROM relab"
    grid = (
        f",\ngrid AS (SELECT DISTINCT {_by(by)}label AS category, unnest(generate_series(lo, hi)) AS year FROM lab)\n"
        f"SELECT {_by(by, 'g.')}g.year, g.category, coalesce(v.value, 0.0) AS value FROM grid g "
        f"LEFT JOIN relab v ON {_on(by, 'g', 'v', ('year', 'category'))}"
    )
    return head + cells + lab + grid


def top_values_sql(rows: str, column: str, n: int) -> str:
    """The ``n`` values of ``column`` with the largest tonnes, ties to the smaller value."""
    return (
        f"SELECT CAST({column} AS VARCHAR) AS facet FROM ({rows}) q GROUP BY 1 "
        f"ORDER BY sum(consumption_live_t) DESC NULLS LAST, 1 ASC NULLS LAST LIMIT {n}"
    )


def links_sql(
    rows: str,
    stages: tuple[tuple[str, str], ...],
    *,
    cutoff: float | None = None,
    by: tuple[str, ...] = (),
    ctes: str = "",
) -> str:
    """``(*by, stage, from_stage_label, from_node, to_stage_label, to_node, value)``."""
    m = len(stages)
    parts = [f"WITH {ctes + ', ' if ctes else ''}r AS ({rows})"]
    nodes = " UNION ALL ".join(
        f"SELECT {_by(by)}{i + 1} AS stage, CAST({c} AS VARCHAR) AS node, consumption_live_t AS v FROM r"
        for i, (c, _) in enumerate(stages)
    )
    parts.append(f"nodes AS (SELECT {_by(by)}stage, node, sum(v) AS nt FROM ({nodes}) x GROUP BY ALL)")
    parts.append(f"tot AS (SELECT {_by(by)}stage, sum(nt) AS tot FROM nodes GROUP BY ALL)")
    label = f"CASE WHEN n.nt < {cutoff} * t.tot THEN 'Other' ELSE n.node END" if cutoff is not None else "n.node"
    parts.append(
        f"lab AS (SELECT {_by(by, 'n.')}n.stage, n.node, {label} AS label FROM nodes n "
        f"JOIN tot t ON {_on(by, 'n', 't', ('stage',))})"
    )
    links = " UNION ALL ".join(
        f"SELECT {_by(by)}{i + 1} AS stage, CAST({stages[i][0]} AS VARCHAR) AS f, "
        f"CAST({stages[i + 1][0]} AS VARCHAR) AS t, consumption_live_t AS v FROM r"
        for i in range(m - 1)
    )
    labels = "[" + ", ".join(f"'{lbl}'" for _, lbl in stages) + "]"
    parts.append(f"links AS ({links})")
    sql = ",\n".join(parts) + (
        f"\nSELECT {_by(by, 'k.')}k.stage, {labels}[k.stage] AS from_stage_label, a.label AS from_node, "
        f"{labels}[k.stage + 1] AS to_stage_label, b.label AS to_node, sum(k.v) AS value FROM links k "
        f"JOIN lab a ON {_on(by, 'k', 'a')} AND a.stage = k.stage AND a.node IS NOT DISTINCT FROM k.f "
        f"JOIN lab b ON {_on(by, 'k', 'b')} AND b.stage = k.stage + 1 AND b.node IS NOT DISTINCT FROM k.t "
        f"GROUP BY {_by(by, 'k.')}k.stage, a.label, b.label"
    )
    return sql


def top_n_sql(
    rows: str,
    group: str,
    fill: str | None,
    *,
    measure: str = "consumption_live_t",
    n: int = 10,
    by: tuple[str, ...] = (),
    ctes: str = "",
) -> str:
    """``(*by, rank, group, fill, value, group_total)`` of the ranked bar charts."""
    fill_sql = f"CAST({fill} AS VARCHAR)" if fill else "CAST(NULL AS VARCHAR)"
    part = "PARTITION BY " + ", ".join(f'"{b}"' for b in by) + " " if by else ""
    return (
        f"WITH {ctes + ', ' if ctes else ''}r AS ({rows}),\n"
        f"cells AS (SELECT {_by(by)}CAST({group} AS VARCHAR) AS grp, {fill_sql} AS fill, sum({measure}) AS value "
        f"FROM r GROUP BY ALL),\n"
        f"groups AS (SELECT {_by(by)}grp, sum(value) AS group_total FROM cells GROUP BY ALL),\n"
        f"ranked AS (SELECT *, row_number() OVER ({part}ORDER BY group_total DESC NULLS LAST, grp ASC NULLS LAST) "
        f"AS rnk FROM groups)\n"
        f"SELECT {_by(by, 'c.')}CAST(k.rnk AS INTEGER) AS rank, c.grp AS \"group\", c.fill, c.value, k.group_total "
        f"FROM cells c JOIN ranked k ON {_on(by, 'c', 'k', ('grp',))} WHERE k.rnk <= {n}"
    )
