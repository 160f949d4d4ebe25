"""DuckDB statements of what the snapshot jobs return, over tables named as stored.

They restate each result independently of the Spark plan and serve as test
oracles.  ``FLAT_ROWS_SQL`` is the flat table; the others build on it.
"""

# The flat table: one row per element of each stored snapshot's list.
FLAT_ROWS_SQL = """
SELECT d.id AS aglomeracao_id, d.nome AS aglomeracao_nome,
       m.id AS municipio_id, m.nome AS municipio_nome,
       m."UF".id AS uf_id, m."UF".sigla AS uf_sigla, m."UF".nome AS uf_nome,
       m."UF".regiao.id AS regiao_id, m."UF".regiao.sigla AS regiao_sigla,
       m."UF".regiao.nome AS regiao_nome, d.extracted_at
FROM agglomeration_docs d, unnest(d.municipios) AS u(m)
"""

FLATTEN_STORED_SNAPSHOTS_SQL = FLAT_ROWS_SQL

FLATTEN_OUTER_MODE_SQL = f"""
SELECT aglomeracao_id, aglomeracao_nome, municipio_id, municipio_nome, uf_id, uf_sigla, uf_nome,
       regiao_id, regiao_sigla, regiao_nome
FROM ({FLAT_ROWS_SQL})
UNION ALL
SELECT id, nome, NULL::INT, NULL, NULL::INT, NULL, NULL, NULL::INT, NULL, NULL
FROM agglomeration_docs WHERE municipios IS NULL OR len(municipios) = 0
"""

COUNT_ALL_ROWS_SQL = """
SELECT CAST(coalesce(sum(coalesce(len(municipios), 0)), 0) AS BIGINT) AS total FROM agglomeration_docs
"""

MEMBERS_PER_REGION_SQL = f"""
SELECT regiao_nome, count(*) AS total FROM ({FLAT_ROWS_SQL}) GROUP BY regiao_nome
"""

MEMBERS_PER_REGION_SORTED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, regiao_nome ASC NULLS LAST) AS INT) AS position,
       regiao_nome, total
FROM ({MEMBERS_PER_REGION_SQL})
"""

TOP_AGGLOMERATIONS_BY_MEMBERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY qtd_municipios DESC, aglomeracao_nome ASC NULLS LAST) AS INT)
         AS position, aglomeracao_nome, qtd_municipios
FROM (SELECT aglomeracao_nome, count(*) AS qtd_municipios FROM ({FLAT_ROWS_SQL}) GROUP BY aglomeracao_nome)
QUALIFY position <= 10
"""

DEDUPE_FLAT_ROWS_SQL = f"""
SELECT aglomeracao_id, aglomeracao_nome, municipio_id, municipio_nome, uf_id, uf_sigla, uf_nome,
       regiao_id, regiao_sigla, regiao_nome, count(*) AS copies
FROM ({FLAT_ROWS_SQL})
GROUP BY ALL
"""

LATEST_SNAPSHOT_FLAT_SQL = f"""
SELECT DISTINCT f.* FROM ({FLAT_ROWS_SQL}) f
JOIN (SELECT id, max(extracted_at) AS latest FROM agglomeration_docs WHERE id IS NOT NULL GROUP BY id) l
  ON f.aglomeracao_id = l.id AND f.extracted_at = l.latest
"""

LOOKUP_JOIN_STATE_NAMES_SQL = f"""
SELECT f.aglomeracao_id, f.municipio_id, f.uf_id, f.uf_sigla,
       u.sigla AS dim_uf_sigla, u.nome AS dim_uf_nome, r.nome AS dim_regiao_nome
FROM ({FLAT_ROWS_SQL}) f
LEFT JOIN federal_units u ON f.uf_id = u.uf_id
LEFT JOIN macro_regions r ON u.regiao_id = r.regiao_id
"""

STATE_DIMENSION_CONFORMANCE_SQL = f"""
SELECT f.uf_id,
       CASE WHEN f.uf_id IS NULL THEN 'missing_state'
            WHEN u.uf_id IS NULL THEN 'unknown_state'
            WHEN f.uf_sigla IS DISTINCT FROM u.sigla THEN 'sigla'
            WHEN f.uf_nome IS DISTINCT FROM u.nome THEN 'nome'
            WHEN f.regiao_id IS DISTINCT FROM u.regiao_id THEN 'regiao'
            ELSE 'ok' END AS kind,
       count(*) AS rows
FROM ({FLAT_ROWS_SQL}) f LEFT JOIN federal_units u ON f.uf_id = u.uf_id
GROUP BY ALL
"""

MULTI_AGGLOMERATION_MUNICIPALITIES_SQL = f"""
SELECT municipio_id, count(DISTINCT aglomeracao_id) AS agglomerations,
       list_sort(list(DISTINCT aglomeracao_id)) AS aglomeracao_ids
FROM ({FLAT_ROWS_SQL})
WHERE municipio_id IS NOT NULL AND aglomeracao_id IS NOT NULL
GROUP BY municipio_id HAVING count(DISTINCT aglomeracao_id) >= 2
"""

NEST_FLAT_ROWS_COUNTS_SQL = f"""
SELECT aglomeracao_id AS id, aglomeracao_nome AS nome, CAST(count(*) AS INT) AS n_municipios
FROM ({FLAT_ROWS_SQL}) GROUP BY ALL
"""

GRAPH_VERTICES_EDGES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'municipality' AS src_kind, CAST(municipio_id AS VARCHAR) AS src_id, 'member_of' AS relation,
         'agglomeration' AS dst_kind, aglomeracao_id AS dst_id
  FROM ({FLAT_ROWS_SQL}) WHERE municipio_id IS NOT NULL AND aglomeracao_id IS NOT NULL
  UNION ALL
  SELECT 'municipality', CAST(municipio_id AS VARCHAR), 'in_state', 'state', CAST(uf_id AS VARCHAR)
  FROM ({FLAT_ROWS_SQL}) WHERE municipio_id IS NOT NULL AND uf_id IS NOT NULL
  UNION ALL
  SELECT 'state', CAST(uf_id AS VARCHAR), 'in_region', 'region', CAST(regiao_id AS VARCHAR)
  FROM ({FLAT_ROWS_SQL}) WHERE uf_id IS NOT NULL AND regiao_id IS NOT NULL
)
"""

GRAPH_STATE_ADJACENCY_SQL = f"""
WITH spans AS (
  SELECT DISTINCT aglomeracao_id, uf_id FROM ({FLAT_ROWS_SQL})
  WHERE aglomeracao_id IS NOT NULL AND uf_id IS NOT NULL
)
SELECT a.uf_id AS uf_a, b.uf_id AS uf_b, count(*) AS shared_agglomerations
FROM spans a JOIN spans b ON a.aglomeracao_id = b.aglomeracao_id AND a.uf_id < b.uf_id
GROUP BY ALL
"""

SNAPSHOT_MEMBERSHIP_DIFF_SQL = """
WITH snaps AS (
  SELECT id, extracted_at,
         lag(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS prev_at
  FROM (SELECT DISTINCT id, extracted_at FROM agglomeration_docs WHERE id IS NOT NULL)
),
members AS (
  SELECT DISTINCT d.id, d.extracted_at, m.id AS municipio_id
  FROM agglomeration_docs d, unnest(d.municipios) AS u(m)
  WHERE d.id IS NOT NULL AND m.id IS NOT NULL
)
SELECT s.id AS aglomeracao_id, s.extracted_at, c.municipio_id, 'added' AS change
FROM snaps s JOIN members c ON c.id = s.id AND c.extracted_at = s.extracted_at
WHERE s.prev_at IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM members p WHERE p.id = s.id AND p.extracted_at = s.prev_at AND p.municipio_id = c.municipio_id)
UNION ALL
SELECT s.id, s.extracted_at, p.municipio_id, 'removed'
FROM snaps s JOIN members p ON p.id = s.id AND p.extracted_at = s.prev_at
WHERE NOT EXISTS (
  SELECT 1 FROM members c WHERE c.id = s.id AND c.extracted_at = s.extracted_at AND c.municipio_id = p.municipio_id)
"""
