"""DuckDB expressions shared by the statements that state the queries' results."""


def day_sql(text: str) -> str:
    """The day a day text names, as in :func:`viewlake.functions.dates.day_of`."""
    t = f"trim({text})"
    return (
        f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([T ].*)?$', 's') "
        f"THEN try_cast(regexp_extract({t}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1) AS DATE) END)"
    )


def strict_date_sql(text: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
        f"THEN try_cast({text} AS DATE) END)"
    )


def capture_time_sql(utcisonow: str = "utcisonow", timestamp: str = "timestamp") -> str:
    return (
        f"coalesce("
        f"CASE WHEN regexp_matches({utcisonow}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{6}}$') "
        f"THEN try_strptime({utcisonow}, '%Y-%m-%dT%H:%M:%S.%f') END, "
        f"CASE WHEN regexp_matches({timestamp}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN try_strptime({timestamp}, '%Y-%m-%d %H:%M:%S') END)"
    )


OBSERVATIONS = (
    "SELECT s.repo, v.timestamp AS timestamp, v.count AS count, v.uniques AS uniques "
    "FROM (SELECT repo, unnest(stats.views) AS v FROM traffic_snapshots) s"
)

DAILY = (
    "SELECT repo, " + day_sql("timestamp") + " AS date, max(count) AS count, max(uniques) AS uniques "
    "FROM (" + OBSERVATIONS + ") GROUP BY ALL"
)
