"""DuckDB SQL twins of the column parsers, for checking job results in a second engine.

Each function returns SQL text for one expression. The check queries of
the reports are built from these pieces, written independently of the Spark
code they check.
"""

from __future__ import annotations

from tripyard.schemas import CANONICAL_YELLOW_FIELDS, COORDINATE_COLUMNS, YELLOW_ERAS, yellow_source_type

BLANKS_SQL = "' \t\r\n'"


def trimmed(col: str) -> str:
    return f"trim({col}, {BLANKS_SQL})"


def blank_to_null(col: str) -> str:
    return f"NULLIF({col}, '')"


def number(col: str) -> str:
    t = trimmed(col)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({t} AS DOUBLE) END)"


def whole(col: str) -> str:
    t = trimmed(col)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?\\d+') THEN TRY_CAST({t} AS INTEGER) END)"


def timestamp(col: str) -> str:
    t = trimmed(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}') THEN TRY_CAST({t} || '-01-01' AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}') THEN TRY_CAST({t} || '-01' AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?)?') "
        f"AND NOT regexp_full_match({t}, '.*[ T](2[4-9]|[3-9]\\d):.*|.*:[6-9]\\d(\\..*)?') "
        f"THEN TRY_CAST({t} AS TIMESTAMP) END)"
    )


def round_half_away(expr: str, digits: int = 2) -> str:
    """Round on the shortest decimal text of a double, half away from zero."""
    return f"CAST(round(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {digits}) AS DOUBLE)"


def tips_rate(tips: str = "tips", total: str = "total") -> str:
    return round_half_away(f"{number(tips)} / NULLIF({number(total)}, 0)")


# Landing rows with every typed field parsed, as a subquery.
PARSED_LANDING = f"""(SELECT *,
    {whole('pickup_zone')} AS pickup_zone_id,
    {whole('dropoff_zone')} AS dropoff_zone_id,
    {whole('trip_time_by_sec')} AS duration_sec,
    {timestamp('pickup_time')} AS pickup_ts,
    {timestamp('dropoff_time')} AS dropoff_ts,
    {number('fare')} AS fare_value,
    {number('tips')} AS tips_value,
    {number('total')} AS total_value,
    {tips_rate()} AS tips_rate
  FROM landing_trips)"""


# ---------------------------------------------------------------------------
# Yellow-cab lines


def _field(i: int) -> str:
    return f"list_extract(string_split(line, ','), {i + 1})"


def _typed_field(i: int, type_name: str) -> str:
    f = _field(i)
    if type_name == "string":
        return f"NULLIF({f}, '')"
    if type_name == "int":
        return f"(CASE WHEN regexp_full_match({f}, '[+-]?\\d+') THEN TRY_CAST({f} AS INTEGER) END)"
    if type_name == "double":
        return f"(CASE WHEN regexp_full_match({f}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({f} AS DOUBLE) END)"
    if type_name == "timestamp_ntz":
        return (
            f"(CASE WHEN regexp_full_match({f}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN TRY_STRPTIME({f}, '%Y-%m-%d %H:%M:%S') END)"
        )
    raise ValueError(type_name)


_DUCK_TYPES = {"string": "VARCHAR", "int": "INTEGER", "double": "DOUBLE", "timestamp_ntz": "TIMESTAMP"}


def _era_expr(era, name: str, type_name: str) -> str:
    if name == "taxi_type":
        return "'yellow'"
    if name in ("trip_year", "trip_month"):
        i = era.fields.index("pickup_datetime")
        fmt = "%Y" if name == "trip_year" else "%m"
        return f"strftime({_typed_field(i, 'timestamp_ntz')}, '{fmt}')"
    if name in era.defaults:
        v = era.defaults[name]
        return f"CAST({v!r} AS {_DUCK_TYPES[type_name]})" if v != "" else "''"
    i = era.fields.index(name)
    expr = _typed_field(i, yellow_source_type(name))
    if name in COORDINATE_COLUMNS:
        return f"CAST({expr} AS VARCHAR)"
    return f"CAST({expr} AS {_DUCK_TYPES[type_name]})"


def era_case(period: str = "period") -> str:
    parts = []
    for e in YELLOW_ERAS:
        cond = f"{period} >= '{e.first_period}'" + (f" AND {period} <= '{e.last_period}'" if e.last_period else "")
        parts.append(f"WHEN {cond} THEN '{e.letter}'")
    return "CASE " + " ".join(parts) + " END"


def canonical_yellow(source: str = "yellow_trip_lines", keep_period: bool = True) -> str:
    """Canonical 24 columns (plus ``period``) of the non-blank lines of ``source``."""
    cols = []
    for name, type_name in CANONICAL_YELLOW_FIELDS:
        branches = " ".join(f"WHEN era = '{e.letter}' THEN {_era_expr(e, name, type_name)}" for e in YELLOW_ERAS)
        cols.append(f"CASE {branches} END AS {name}")
    keep = ", period" if keep_period else ""
    return (
        f"(SELECT {', '.join(cols)}{keep} FROM "
        f"(SELECT *, {era_case()} AS era FROM {source} WHERE trim(line) <> '') AS l)"
    )
