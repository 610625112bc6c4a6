"""DuckDB SQL equivalents of the ``answers`` jobs."""

from reelwright import presets
from reelwright.plans.titles_sql import TITLES_WITH_NUMBERS


def _prompt(task: str, title_expr: str) -> str:
    template = presets.PROMPTS[task].format(title="%s", year="%s", runtime="%s")
    values = (
        f"coalesce({value}::VARCHAR, 'None')"
        for value in (title_expr, "start_year", "runtime_minutes")
    )
    return f"printf('{template}', {', '.join(values)})"


RENDER_PROMPTS = f"""
SELECT row_id, {_prompt("plot", "primary_title")} AS plot_prompt,
    {_prompt("awards", "coalesce(primary_title, original_title)")} AS awards_prompt
FROM ({TITLES_WITH_NUMBERS})
"""

ENRICH_PLOTS_AWARDS = """
WITH latest AS (
    SELECT tconst, task, answer FROM completions WHERE answer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst, task ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT row_id, tconst, plot, awards
FROM titles
LEFT JOIN (SELECT tconst, replace(answer, chr(10), ' ') AS plot FROM latest WHERE task = 'plot') USING (tconst)
LEFT JOIN (SELECT tconst, contains(answer, 'Yes')::INTEGER AS awards FROM latest WHERE task = 'awards') USING (tconst)
"""

MISSING_PLOTS = """
SELECT row_id, split_name, tconst, count(DISTINCT call_id) AS n_calls,
    CASE WHEN tconst IS NULL THEN 'no_id' WHEN count(call_id) = 0 THEN 'never_asked' ELSE 'failed' END AS reason
FROM titles LEFT JOIN (FROM completions WHERE task = 'plot') USING (tconst)
GROUP BY row_id, split_name, tconst HAVING count(answer) = 0
"""
