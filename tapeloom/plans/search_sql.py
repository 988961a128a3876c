"""DuckDB reference queries for the jobs in ``search``, comparing every term with every symbol."""

# The pattern is null if the term ends in an unescaped backslash.
_LIKE_PATTERN = r"CASE WHEN regexp_full_match(term, '(?s)([^\\]|\\.)*') THEN term END"
_SYMBOL_CONTAINS_PATTERN = r"lower(symbol) LIKE '%' || lower(pattern) || '%' ESCAPE '\'"


def _resolve_terms_sql(terms: str) -> str:
    return rf"""(
    SELECT term,
           CASE WHEN symbol = term THEN 1
                WHEN lower(symbol) LIKE lower(pattern) ESCAPE '\' THEN 2
                WHEN symbol LIKE pattern || '%' ESCAPE '\' THEN 3
                WHEN symbol LIKE '%' || pattern || '%' ESCAPE '\' THEN 4
                WHEN {_SYMBOL_CONTAINS_PATTERN} THEN 5 END AS tier,
           count(*) AS n, min(id) AS first_id
    FROM (SELECT DISTINCT term, {_LIKE_PATTERN} AS pattern FROM {terms}), companies
    WHERE tier IS NOT NULL GROUP BY term, tier
    QUALIFY tier = min(tier) OVER (PARTITION BY term)
    )"""


RESOLVE_EXACT = """
SELECT search_id, count(id) AS n_matches, CASE count(id) WHEN 1 THEN min(id) ELSE 0 END AS company_id
FROM search_terms LEFT JOIN companies ON symbol = term GROUP BY search_id
"""

RESOLVE_FUZZY = f"""
SELECT search_id, tier, coalesce(n, 0) AS n_matches,
       CASE n WHEN 1 THEN first_id ELSE 0 END AS company_id
FROM search_terms LEFT JOIN {_resolve_terms_sql("search_terms")} USING (term)
"""

SEARCH_SYMBOLS = f"""
SELECT search_id, count(id) AS n_matches,
       CASE WHEN count(id) BETWEEN 1 AND getmax - 1 THEN list(id ORDER BY id) ELSE [] END AS company_ids
FROM (SELECT *, {_LIKE_PATTERN} AS pattern FROM search_terms WHERE getmax > 1)
LEFT JOIN companies ON {_SYMBOL_CONTAINS_PATTERN}
GROUP BY search_id, getmax
"""

KNOWN_SYMBOLS = f"""
WITH quoted AS (
    SELECT symbol AS term, count(*) AS n_quotes FROM raw_quotes WHERE symbol IS NOT NULL GROUP BY 1
)
SELECT term AS symbol, coalesce(n = 1, false) AS known,
       CASE n WHEN 1 THEN first_id ELSE 0 END AS company_id, n_quotes
FROM quoted LEFT JOIN {_resolve_terms_sql("quoted")} USING (term)
"""
