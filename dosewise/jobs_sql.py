"""Reference SQL (DuckDB dialect) stating what each job of :mod:`dosewise.jobs` returns.

Each constant runs over the input tables registered as views under their own names
(``dose_records``, ``wh_aplicacao`` ...). They are a second, independent statement of the
same results, written in plain SQL with window functions, and the tests compare every
Spark job with its constant. Nothing in the library executes them.
"""

from __future__ import annotations

from dosewise.model import RECORD_FIELDS as _RECORD_FIELDS

# -- scalar pieces ---------------------------------------------------------------------

# Age text to INT: trimmed, read as a decimal; whole values in INT range only.
_AGE = (
    "CASE WHEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,18)) "
    "= floor(TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,18))) "
    "AND TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,18)) BETWEEN -2147483648 AND 2147483647 "
    "THEN CAST(TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,18)) AS INTEGER) END"
)

_BAND = (
    "CASE WHEN {a} < 12 THEN 'Crianças (0-11)' WHEN {a} BETWEEN 12 AND 17 THEN 'Adolescentes (12-17)' "
    "WHEN {a} BETWEEN 18 AND 59 THEN 'Adultos (18-59)' WHEN {a} >= 60 THEN 'Idosos (60+)' "
    "ELSE 'Não Informado' END"
)

_DATE_RE = (
    "^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
    "([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]+)?)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?$"
)

# Weekday number as text ('0' Sunday): the regular expression gates the forms; DuckDB's
# own TIMESTAMPTZ parser reads the instant (a 'Z' is appended when there is no offset,
# so the session time zone plays no part), and the weekday is taken in UTC.
_WEEKDAY_NUMBER = (
    "CASE WHEN regexp_full_match({d}, '" + _DATE_RE + "') AND TRY_CAST(substr({d}, 1, 10) AS DATE) IS NOT NULL "
    "THEN CAST(dayofweek(timezone('UTC', CAST(CASE WHEN length({d}) = 10 THEN {d} || ' 00:00:00Z' "
    "WHEN regexp_full_match({d}, '.*(Z|[+-][0-9]{{2}}:[0-9]{{2}})') AND length({d}) > 16 THEN {d} "
    "ELSE {d} || 'Z' END AS TIMESTAMPTZ))) AS VARCHAR) END"
)

# UTC day of a valid date text, under the same gate.
_UTC_DATE = (
    "CASE WHEN regexp_full_match({d}, '" + _DATE_RE + "') AND TRY_CAST(substr({d}, 1, 10) AS DATE) IS NOT NULL "
    "THEN CAST(timezone('UTC', CAST(CASE WHEN length({d}) = 10 THEN {d} || ' 00:00:00Z' "
    "WHEN regexp_full_match({d}, '.*(Z|[+-][0-9]{{2}}:[0-9]{{2}})') AND length({d}) > 16 THEN {d} "
    "ELSE {d} || 'Z' END AS TIMESTAMPTZ)) AS DATE) END"
)

_WEEKDAY_NAME = (
    "CASE " + _WEEKDAY_NUMBER + " WHEN '0' THEN 'Domingo' WHEN '1' THEN 'Segunda' WHEN '2' THEN 'Terça' "
    "WHEN '3' THEN 'Quarta' WHEN '4' THEN 'Quinta' WHEN '5' THEN 'Sexta' WHEN '6' THEN 'Sábado' END"
)


def age_sql(x: str) -> str:
    return _AGE.format(x=x)


def band_sql(a: str) -> str:
    return _BAND.format(a=a)


def weekday_number_sql(d: str) -> str:
    return _WEEKDAY_NUMBER.format(d=d)


def weekday_name_sql(d: str) -> str:
    return _WEEKDAY_NAME.format(d=d)


_SENTINEL = "'Sem registro no sistema de informação de origem'"

# -- projections and filters ---------------------------------------------------------------

PROJECT_RENAME = """
SELECT _ord, codigo_paciente AS id, tipo_sexo_paciente AS sexo, numero_idade_paciente AS idade,
       numero_cep_paciente AS cep, descricao_nacionalidade_paciente AS nacionalidade,
       codigo_raca_cor_paciente AS raca_cor_fk, codigo_municipio_paciente AS municipio_fk,
       codigo_etnia_indigena_paciente AS etnia_indigena_fk
FROM dose_records
"""

DROP_NULL_KEYS = """
SELECT _ord, codigo_cnes_estabelecimento, codigo_documento
FROM dose_records WHERE codigo_cnes_estabelecimento IS NOT NULL
"""

CONFORM_TYPES = f"""
SELECT _ord, numero_idade_paciente, {age_sql('numero_idade_paciente')} AS idade FROM dose_records
"""

FILTER_EQUALS = "SELECT codigo, nome, uf_sigla FROM wh_municipio WHERE nome = 'BELO HORIZONTE'"

FILTER_SENTINEL = f"SELECT codigo, descricao FROM wh_local_aplicacao WHERE descricao <> {_SENTINEL}"

RANGE_PREDICATES = """
SELECT id, idade, idade < 12 AS menor_12, idade BETWEEN 12 AND 17 AS de_12_a_17,
       idade BETWEEN 18 AND 59 AS de_18_a_59, idade >= 60 AS maior_igual_60
FROM wh_paciente
"""

# -- deduplication and the 20 tables ---------------------------------------------------

DEDUP_KEEP_FIRST = """
SELECT * FROM dose_records WHERE codigo_documento IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo_documento ORDER BY _ord) = 1
"""

UNION_ROLES = """
SELECT 'paciente' AS _role, _ord, codigo_municipio_paciente AS codigo, nome_municipio_paciente AS nome,
       sigla_uf_paciente AS uf_sigla FROM dose_records
UNION ALL
SELECT 'estabelecimento', _ord, codigo_municipio_estabelecimento, nome_municipio_estabelecimento,
       sigla_uf_estabelecimento FROM dose_records
"""


def _two_roles(first: str, second: str) -> str:
    roles = {
        "paciente": "codigo_municipio_paciente, nome_municipio_paciente, sigla_uf_paciente",
        "estabelecimento": "codigo_municipio_estabelecimento, nome_municipio_estabelecimento, sigla_uf_estabelecimento",
    }
    return f"""
SELECT codigo, nome, uf_sigla FROM (
  SELECT 0 AS r, _ord, {roles[first]} FROM dose_records
  UNION ALL
  SELECT 1 AS r, _ord, {roles[second]} FROM dose_records
) t(r, _ord, codigo, nome, uf_sigla)
WHERE codigo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY r, _ord) = 1
"""


CONFORM_DIMENSION = _two_roles("estabelecimento", "paciente")
DIM_MUNICIPIO = _two_roles("paciente", "estabelecimento")

DIM_UF = """
SELECT sigla, nome FROM (
  SELECT 0 AS r, _ord, sigla_uf_paciente, nome_uf_paciente FROM dose_records
  UNION ALL
  SELECT 1 AS r, _ord, sigla_uf_estabelecimento, nome_uf_estabelecimento FROM dose_records
) t(r, _ord, sigla, nome)
WHERE sigla IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sigla ORDER BY r, _ord) = 1
"""


def _lookup(code: str, description: str) -> str:
    return f"""
SELECT {code} AS codigo, {description} AS descricao FROM dose_records WHERE {code} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {code} ORDER BY _ord) = 1
"""


DIM_RACA_COR = _lookup("codigo_raca_cor_paciente", "nome_raca_cor_paciente")
DIM_ETNIA_INDIGENA = _lookup("codigo_etnia_indigena_paciente", "nome_etnia_indigena_paciente")
DIM_FABRICANTE = _lookup("codigo_vacina_fabricante", "descricao_vacina_fabricante")
DIM_DOSE_VACINA = _lookup("codigo_dose_vacina", "descricao_dose_vacina")
DIM_GRUPO_ATENDIMENTO = _lookup("codigo_vacina_grupo_atendimento", "descricao_vacina_grupo_atendimento")
DIM_CATEGORIA_ATENDIMENTO = _lookup("codigo_vacina_categoria_atendimento", "descricao_vacina_categoria_atendimento")
DIM_TIPO_ESTABELECIMENTO = _lookup("codigo_tipo_estabelecimento", "descricao_tipo_estabelecimento")
DIM_NATUREZA_ESTABELECIMENTO = _lookup("codigo_natureza_estabelecimento", "descricao_natureza_estabelecimento")
DIM_LOCAL_APLICACAO = _lookup("codigo_local_aplicacao", "descricao_local_aplicacao")
DIM_VIA_ADMINISTRACAO = _lookup("codigo_via_administracao", "descricao_via_administracao")
DIM_ESTRATEGIA_VACINACAO = _lookup("codigo_estrategia_vacinacao", "descricao_estrategia_vacinacao")
DIM_CONDICAO_MATERNAL = _lookup("codigo_condicao_maternal", "descricao_condicao_maternal")
DIM_ORIGEM_REGISTRO = _lookup("codigo_origem_registro", "descricao_origem_registro")
DIM_SISTEMA_ORIGEM = _lookup("codigo_sistema_origem", "descricao_sistema_origem")

ENTITY_PACIENTE = f"""
SELECT codigo_paciente AS id, tipo_sexo_paciente AS sexo, {age_sql('numero_idade_paciente')} AS idade,
       numero_cep_paciente AS cep, descricao_nacionalidade_paciente AS nacionalidade,
       codigo_raca_cor_paciente AS raca_cor_fk, codigo_municipio_paciente AS municipio_fk,
       codigo_etnia_indigena_paciente AS etnia_indigena_fk
FROM dose_records WHERE codigo_paciente IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo_paciente ORDER BY _ord) = 1
"""

ENTITY_ESTABELECIMENTO = """
SELECT codigo_cnes_estabelecimento AS id, nome_razao_social_estabelecimento AS razao_social,
       nome_fantasia_estalecimento AS nome_fantasia, codigo_municipio_estabelecimento AS municipio_fk,
       codigo_tipo_estabelecimento AS tipo_fk, codigo_natureza_estabelecimento AS natureza_fk
FROM dose_records WHERE codigo_cnes_estabelecimento IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo_cnes_estabelecimento ORDER BY _ord) = 1
"""

ENTITY_VACINA = """
SELECT codigo_vacina AS id, descricao_vacina AS descricao, sigla_vacina AS sigla,
       codigo_vacina_fabricante AS fabricante_fk, codigo_vacina_grupo_atendimento AS grupo_atendimento_fk,
       codigo_vacina_categoria_atendimento AS categoria_atendimento_fk
FROM dose_records WHERE codigo_vacina IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo_vacina ORDER BY _ord) = 1
"""

FACT_APLICACAO = """
SELECT codigo_documento AS id, data_vacina AS data_aplicacao, codigo_lote_vacina AS lote, status_documento,
       codigo_paciente AS paciente_fk, codigo_vacina AS vacina_fk, codigo_cnes_estabelecimento AS estabelecimento_fk,
       codigo_dose_vacina AS dose_fk, codigo_local_aplicacao AS local_aplicacao_fk,
       codigo_via_administracao AS via_administracao_fk, codigo_estrategia_vacinacao AS estrategia_fk,
       codigo_condicao_maternal AS condicao_maternal_fk, codigo_origem_registro AS origem_registro_fk,
       codigo_sistema_origem AS sistema_origem_fk
FROM dose_records WHERE codigo_documento IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo_documento ORDER BY _ord) = 1
"""

# -- scalar functions over the stored tables -------------------------------------------

AGE_BAND = f"SELECT id, idade, {band_sql('idade')} AS faixa_etaria FROM wh_paciente"

WEEKDAY_NUMBER = f"SELECT id, data_aplicacao, {weekday_number_sql('data_aplicacao')} AS dia_numero FROM wh_aplicacao"

WEEKDAY_NAME = f"SELECT id, data_aplicacao, {weekday_name_sql('data_aplicacao')} AS dia_semana FROM wh_aplicacao"

# -- joins ---------------------------------------------------------------------------------

JOIN_PATIENT = """
SELECT a.id, a.paciente_fk, p.sexo, p.idade FROM wh_aplicacao a JOIN wh_paciente p ON a.paciente_fk = p.id
"""

JOIN_FACILITY_MUNICIPALITY = """
SELECT a.id, a.estabelecimento_fk, m.codigo AS municipio_codigo, m.nome AS municipio_nome
FROM wh_aplicacao a JOIN wh_estabelecimento e ON a.estabelecimento_fk = e.id
JOIN wh_municipio m ON e.municipio_fk = m.codigo
"""

JOIN_LOOKUP = """
SELECT a.id, a.local_aplicacao_fk, l.descricao
FROM wh_aplicacao a JOIN wh_local_aplicacao l ON a.local_aplicacao_fk = l.codigo
"""

JOIN_FOUR_WAY = """
SELECT a.id, p.idade, m.nome AS municipio_nome
FROM wh_aplicacao a JOIN wh_paciente p ON a.paciente_fk = p.id
JOIN wh_estabelecimento e ON a.estabelecimento_fk = e.id
JOIN wh_municipio m ON e.municipio_fk = m.codigo
"""

# -- aggregation, order, top-k -------------------------------------------------------------

COUNT_BY_COLUMN = "SELECT dose_fk, count(*) AS total FROM wh_aplicacao GROUP BY dose_fk"

COUNT_BY_EXPRESSION = f"""
SELECT dia_numero, count(*) AS total FROM (
  SELECT {weekday_number_sql('data_aplicacao')} AS dia_numero FROM wh_aplicacao
) GROUP BY dia_numero
"""

SORT_BY_COUNT = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, dose_fk ASC NULLS LAST) AS INTEGER) AS posicao, dose_fk, total
FROM (SELECT dose_fk, count(*) AS total FROM wh_aplicacao GROUP BY dose_fk)
ORDER BY posicao
"""

TOP_K = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, vacina_fk ASC NULLS LAST) AS INTEGER) AS posicao, vacina_fk, total
FROM (SELECT vacina_fk, count(*) AS total FROM wh_aplicacao GROUP BY vacina_fk)
ORDER BY posicao LIMIT 10
"""

# -- key checks ------------------------------------------------------------------------

CHECK_PRIMARY_KEYS = """
SELECT 'wh_aplicacao' AS tabela, id AS chave, count(*) AS linhas FROM wh_aplicacao GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'wh_paciente', id, count(*) FROM wh_paciente GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'wh_estabelecimento', id, count(*) FROM wh_estabelecimento GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'wh_municipio', codigo, count(*) FROM wh_municipio GROUP BY codigo HAVING count(*) > 1 OR codigo IS NULL
UNION ALL SELECT 'wh_local_aplicacao', codigo, count(*) FROM wh_local_aplicacao GROUP BY codigo HAVING count(*) > 1 OR codigo IS NULL
"""

CHECK_FOREIGN_KEYS = """
SELECT 'wh_aplicacao' AS tabela, 'paciente_fk' AS coluna, paciente_fk AS referencia, count(*) AS linhas
FROM wh_aplicacao WHERE paciente_fk IS NOT NULL AND paciente_fk NOT IN (SELECT id FROM wh_paciente WHERE id IS NOT NULL)
GROUP BY paciente_fk
UNION ALL
SELECT 'wh_aplicacao', 'estabelecimento_fk', estabelecimento_fk, count(*)
FROM wh_aplicacao WHERE estabelecimento_fk IS NOT NULL
  AND estabelecimento_fk NOT IN (SELECT id FROM wh_estabelecimento WHERE id IS NOT NULL)
GROUP BY estabelecimento_fk
UNION ALL
SELECT 'wh_aplicacao', 'local_aplicacao_fk', local_aplicacao_fk, count(*)
FROM wh_aplicacao WHERE local_aplicacao_fk IS NOT NULL
  AND local_aplicacao_fk NOT IN (SELECT codigo FROM wh_local_aplicacao WHERE codigo IS NOT NULL)
GROUP BY local_aplicacao_fk
UNION ALL
SELECT 'wh_paciente', 'municipio_fk', municipio_fk, count(*)
FROM wh_paciente WHERE municipio_fk IS NOT NULL AND municipio_fk NOT IN (SELECT codigo FROM wh_municipio WHERE codigo IS NOT NULL)
GROUP BY municipio_fk
UNION ALL
SELECT 'wh_estabelecimento', 'municipio_fk', municipio_fk, count(*)
FROM wh_estabelecimento WHERE municipio_fk IS NOT NULL
  AND municipio_fk NOT IN (SELECT codigo FROM wh_municipio WHERE codigo IS NOT NULL)
GROUP BY municipio_fk
"""

VALIDATE_STORED_WAREHOUSE = f"""
SELECT 'pk' AS tipo, tabela,
       CASE WHEN tabela IN ('wh_municipio', 'wh_local_aplicacao') THEN 'codigo' ELSE 'id' END AS coluna,
       chave AS valor, linhas
FROM ({CHECK_PRIMARY_KEYS})
UNION ALL
SELECT 'fk', tabela, coluna, referencia, linhas FROM ({CHECK_FOREIGN_KEYS})
"""

# -- feed pages and snapshots ----------------------------------------------------------

_FIELDS_FROM_E = ", ".join(f"json_extract_string(e, '$.\"{f}\"') AS {f}" for f in _RECORD_FIELDS)

_DELIVERIES = """
SELECT run_id, page, status, body, fetched_at FROM feed_pages WHERE page >= 0 AND page < 100
QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at) = 1
"""

PAGED_API_SCAN = _DELIVERIES

_PREFIX = f"""
WITH d AS ({_DELIVERIES}),
j AS (
  SELECT run_id, page, status,
         CASE WHEN coalesce(json_valid(body), false) THEN CAST(body AS JSON) END AS jb FROM d
),
o AS (
  SELECT run_id, page, status,
         coalesce(json_type(jb) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(jb) = 'OBJECT' THEN json_array_length(jb, '$.doses_aplicadas_pni') END AS n
  FROM j
),
f AS (
  SELECT run_id, page,
         status <> 200 OR (is_object AND coalesce(n, 0) = 0) AS stop,
         status = 200 AND NOT is_object AS malformed,
         row_number() OVER (PARTITION BY run_id ORDER BY page) - 1 AS rk
  FROM o
),
r AS (
  SELECT run_id, min(CASE WHEN stop THEN page END) AS bad, min(CASE WHEN page <> rk THEN rk END) AS gap,
         count(*) AS n
  FROM f GROUP BY run_id
),
s AS (
  SELECT run_id,
         CASE WHEN bad IS NULL THEN coalesce(gap, CASE WHEN n < 100 THEN n END)
              WHEN coalesce(gap, CASE WHEN n < 100 THEN n END) IS NULL THEN bad
              ELSE least(bad, coalesce(gap, CASE WHEN n < 100 THEN n END)) END AS stop_page
  FROM r
)
SELECT s.run_id, CAST(s.stop_page AS INTEGER) AS stop_page, CAST(coalesce(s.stop_page, 100) AS INTEGER) AS kept_pages,
       coalesce((SELECT bool_or(f.malformed) FROM f WHERE f.run_id = s.run_id AND f.page < coalesce(s.stop_page, 100)),
                false) AS failed
FROM s
"""

PAGE_PREFIX = f"""
WITH p AS ({_PREFIX}),
runs AS (SELECT DISTINCT run_id FROM feed_pages WHERE run_id IS NOT NULL)
SELECT runs.run_id,
       CAST(CASE WHEN p.kept_pages IS NULL THEN 0 ELSE p.stop_page END AS INTEGER) AS stop_page,
       CAST(coalesce(p.kept_pages, 0) AS INTEGER) AS kept_pages,
       coalesce(p.failed, false) AS failed
FROM runs LEFT JOIN p ON runs.run_id = p.run_id
"""

UNNEST_RECORDS = f"""
WITH d AS ({_DELIVERIES}),
p AS ({_PREFIX}),
k AS (
  SELECT d.run_id, d.page, json_extract(d.body, '$.doses_aplicadas_pni[*]') AS elems
  FROM d JOIN p ON d.run_id = p.run_id
  WHERE NOT p.failed AND d.page < coalesce(p.stop_page, 100)
),
x AS (SELECT run_id, page, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos, unnest(elems) AS e FROM k)
SELECT run_id, page, pos, {_FIELDS_FROM_E} FROM x
"""

FETCH_FEED_SNAPSHOT = UNNEST_RECORDS

JSON_SNAPSHOT_SCAN = f"""
WITH v AS (
  SELECT file_id, CASE WHEN coalesce(json_valid(content), false) THEN CAST(content AS JSON) END AS jc
  FROM snapshot_files
),
a AS (SELECT file_id, json_extract(jc, '$[*]') AS elems FROM v WHERE json_type(jc) = 'ARRAY'),
x AS (SELECT file_id, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos, unnest(elems) AS e FROM a)
SELECT file_id, pos, {_FIELDS_FROM_E} FROM x
"""

# -- loads ---------------------------------------------------------------------------------

# Table name and key field of every single-role table, in load order.
_KEYED = (
    ("RacaCor", "codigo_raca_cor_paciente"), ("EtniaIndigena", "codigo_etnia_indigena_paciente"),
    ("Fabricante", "codigo_vacina_fabricante"), ("DoseVacina", "codigo_dose_vacina"),
    ("GrupoAtendimento", "codigo_vacina_grupo_atendimento"),
    ("CategoriaAtendimento", "codigo_vacina_categoria_atendimento"),
    ("TipoEstabelecimento", "codigo_tipo_estabelecimento"),
    ("NaturezaEstabelecimento", "codigo_natureza_estabelecimento"),
    ("LocalAplicacao", "codigo_local_aplicacao"), ("ViaAdministracao", "codigo_via_administracao"),
    ("EstrategiaVacinacao", "codigo_estrategia_vacinacao"), ("CondicaoMaternal", "codigo_condicao_maternal"),
    ("OrigemRegistro", "codigo_origem_registro"), ("SistemaOrigem", "codigo_sistema_origem"),
    ("Paciente", "codigo_paciente"), ("Estabelecimento", "codigo_cnes_estabelecimento"),
    ("Vacina", "codigo_vacina"), ("Aplicacao", "codigo_documento"),
)


def _manifest(records: str) -> str:
    """Row count per table of a load over the records relation: distinct non-null keys."""
    parts = [f"SELECT '{t}' AS tabela, count(DISTINCT {k}) AS linhas FROM {records}" for t, k in _KEYED]
    parts.append(
        f"SELECT 'UF', count(DISTINCT s) FROM (SELECT sigla_uf_paciente AS s FROM {records} "
        f"UNION ALL SELECT sigla_uf_estabelecimento FROM {records})"
    )
    parts.append(
        f"SELECT 'Municipio', count(DISTINCT c) FROM (SELECT codigo_municipio_paciente AS c FROM {records} "
        f"UNION ALL SELECT codigo_municipio_estabelecimento FROM {records})"
    )
    return "\nUNION ALL\n".join(parts)


FULL_REFRESH = _manifest("dose_records")
INCREMENTAL_MERGE_LOAD = FULL_REFRESH
COLLECT_AND_LOAD = f"WITH recs AS ({UNNEST_RECORDS}) " + _manifest("recs")
RELOAD_FROM_SNAPSHOT_FILES = f"WITH recs AS ({JSON_SNAPSHOT_SCAN}) " + _manifest("recs")

JSON_SNAPSHOT_SINK = "SELECT * FROM dose_records"
TABLE_SINK = "SELECT id, sexo, idade, cep, nacionalidade, raca_cor_fk, municipio_fk, etnia_indigena_fk FROM wh_paciente"

STREAM_FEED_INGEST = UNNEST_RECORDS

DOCUMENT_VERSIONS = """
SELECT codigo_documento, count(*) AS versoes, min(_ord) AS primeira_ordem,
       count(DISTINCT status_documento) AS status_distintos, count(DISTINCT data_vacina) AS datas_distintas
FROM dose_records WHERE codigo_documento IS NOT NULL GROUP BY codigo_documento
"""

DOSES_BY_VACCINE = f"""
WITH Aplicacao AS ({FACT_APLICACAO}), Vacina AS ({ENTITY_VACINA})
SELECT v.descricao AS vacina, count(*) AS total_aplicacoes
FROM Aplicacao a JOIN Vacina v ON a.vacina_fk = v.id
GROUP BY v.descricao ORDER BY total_aplicacoes DESC, vacina ASC NULLS LAST
"""

EXTRACT_DIMENSION = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, * FROM ({sql})"
    for t, sql in (
        ("RacaCor", DIM_RACA_COR), ("EtniaIndigena", DIM_ETNIA_INDIGENA), ("Fabricante", DIM_FABRICANTE),
        ("DoseVacina", DIM_DOSE_VACINA), ("GrupoAtendimento", DIM_GRUPO_ATENDIMENTO),
        ("CategoriaAtendimento", DIM_CATEGORIA_ATENDIMENTO), ("TipoEstabelecimento", DIM_TIPO_ESTABELECIMENTO),
        ("NaturezaEstabelecimento", DIM_NATUREZA_ESTABELECIMENTO), ("LocalAplicacao", DIM_LOCAL_APLICACAO),
        ("ViaAdministracao", DIM_VIA_ADMINISTRACAO), ("EstrategiaVacinacao", DIM_ESTRATEGIA_VACINACAO),
        ("CondicaoMaternal", DIM_CONDICAO_MATERNAL), ("OrigemRegistro", DIM_ORIGEM_REGISTRO),
        ("SistemaOrigem", DIM_SISTEMA_ORIGEM),
    )
)

LATE_ARRIVALS = f"""
WITH first AS (
  SELECT data_vacina, data_importacao FROM dose_records WHERE codigo_documento IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY codigo_documento ORDER BY _ord) = 1
),
d AS (SELECT ({_UTC_DATE.format(d='data_importacao')}) - ({_UTC_DATE.format(d='data_vacina')}) AS delay FROM first)
SELECT CASE WHEN delay IS NULL THEN 'sem data' WHEN delay < 0 THEN 'antes da dose'
            WHEN delay BETWEEN 0 AND 7 THEN '0-7 dias' WHEN delay BETWEEN 8 AND 30 THEN '8-30 dias'
            WHEN delay BETWEEN 31 AND 90 THEN '31-90 dias' ELSE '91+ dias' END AS atraso,
       count(*) AS documentos
FROM d GROUP BY 1
"""

# -- patients, facilities and places through time --------------------------------------------

_DATED = f"SELECT *, {_UTC_DATE.format(d='data_aplicacao')} AS dia FROM ({FACT_APLICACAO})"

DOSES_TOO_EARLY = f"""
WITH d AS (SELECT paciente_fk, vacina_fk, dia, list(id ORDER BY id) AS ids FROM ({_DATED})
           WHERE paciente_fk IS NOT NULL AND vacina_fk IS NOT NULL AND dia IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(dia) OVER w AS dia_anterior, lag(ids) OVER w AS anteriores FROM d
      WINDOW w AS (PARTITION BY paciente_fk, vacina_fk ORDER BY dia))
SELECT unnest(ids) AS id, paciente_fk, vacina_fk, dia, dia_anterior, anteriores, CAST(dia - dia_anterior AS INTEGER) AS intervalo
FROM p WHERE dia - dia_anterior < 28
"""

VACCINATION_CAMPAIGNS = f"""
WITH d AS (SELECT estabelecimento_fk, dia, paciente_fk FROM ({_DATED}) WHERE estabelecimento_fk IS NOT NULL AND dia IS NOT NULL),
f AS (SELECT *, CASE WHEN coalesce(dia - lag(dia) OVER w, 8) > 7 THEN 1 ELSE 0 END AS new
      FROM (SELECT DISTINCT estabelecimento_fk, dia FROM d) WINDOW w AS (PARTITION BY estabelecimento_fk ORDER BY dia)),
p AS (SELECT *, sum(new) OVER (PARTITION BY estabelecimento_fk ORDER BY dia) AS period FROM f)
SELECT estabelecimento_fk, min(dia) AS inicio, max(dia) AS fim, count(DISTINCT dia) AS dias_ativos, count(*) AS doses,
       count(DISTINCT paciente_fk) AS pacientes
FROM d JOIN p USING (estabelecimento_fk, dia) GROUP BY estabelecimento_fk, period
"""

VACCINATION_COVERAGE = f"""
WITH people AS (SELECT id, municipio_fk, {band_sql('idade')} AS faixa_etaria FROM ({ENTITY_PACIENTE})),
g AS (SELECT municipio_fk, faixa_etaria, count(*) AS populacao FROM people GROUP BY ALL),
r AS (SELECT p.municipio_fk, p.faixa_etaria, a.vacina_fk, count(DISTINCT p.id) AS n FROM ({FACT_APLICACAO}) a JOIN people p ON a.paciente_fk = p.id GROUP BY ALL)
SELECT g.municipio_fk, m.nome AS municipio, g.faixa_etaria, v.id AS vacina_fk, g.populacao, coalesce(r.n, 0) AS vacinados,
       coalesce(r.n, 0) / g.populacao AS cobertura
FROM g CROSS JOIN ({ENTITY_VACINA}) v
LEFT JOIN r ON r.municipio_fk IS NOT DISTINCT FROM g.municipio_fk AND r.faixa_etaria = g.faixa_etaria AND r.vacina_fk = v.id
LEFT JOIN ({DIM_MUNICIPIO}) m ON m.codigo = g.municipio_fk
"""

_TRAITS = "sexo, idade, cep, nacionalidade, raca_cor_fk, municipio_fk, etnia_indigena_fk"

PATIENT_HISTORY = f"""
WITH r AS (
  SELECT codigo_paciente AS id, _ord, tipo_sexo_paciente AS sexo, {age_sql('numero_idade_paciente')} AS idade, numero_cep_paciente AS cep,
         descricao_nacionalidade_paciente AS nacionalidade, codigo_raca_cor_paciente AS raca_cor_fk,
         codigo_municipio_paciente AS municipio_fk, codigo_etnia_indigena_paciente AS etnia_indigena_fk
  FROM dose_records WHERE codigo_paciente IS NOT NULL
),
s AS (SELECT *, row({_TRAITS}) AS now, lag(row({_TRAITS})) OVER w AS was, lag(_ord) OVER w AS last FROM r WINDOW w AS (PARTITION BY id ORDER BY _ord)),
v AS (SELECT *, sum(CASE WHEN last IS NULL OR now IS DISTINCT FROM was THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY _ord) AS versao FROM s),
g AS (SELECT id, versao, {', '.join(f'any_value({c}) AS {c}' for c in _TRAITS.split(', '))}, min(_ord) AS desde, count(*) AS registros FROM v GROUP BY id, versao)
SELECT id, CAST(versao AS INTEGER) AS versao, {_TRAITS}, desde, lead(desde) OVER (PARTITION BY id ORDER BY versao) AS ate, registros FROM g
"""

DOSE_CUBE = f"""
WITH a AS (
  SELECT m.uf_sigla AS uf, d.vacina_fk, CASE WHEN p.id IS NOT NULL THEN {band_sql('p.idade')} END AS faixa_etaria, strftime(d.dia, '%Y-%m') AS mes
  FROM ({_DATED}) d LEFT JOIN ({ENTITY_PACIENTE}) p ON p.id = d.paciente_fk
  LEFT JOIN ({ENTITY_ESTABELECIMENTO}) e ON e.id = d.estabelecimento_fk LEFT JOIN ({DIM_MUNICIPIO}) m ON m.codigo = e.municipio_fk
)
SELECT concat(1 - grouping(uf), 1 - grouping(vacina_fk), 1 - grouping(faixa_etaria), 1 - grouping(mes)) AS nivel, uf, vacina_fk, faixa_etaria, mes, count(*) AS doses
FROM a GROUP BY CUBE (uf, vacina_fk, faixa_etaria, mes)
"""

LIVE_DOSE_COUNTS = f"""
WITH d AS (SELECT data_vacina, codigo_municipio_estabelecimento AS municipio FROM dose_records WHERE codigo_documento IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY codigo_documento ORDER BY _ord) = 1)
SELECT {_UTC_DATE.format(d='data_vacina')} AS dia, municipio, count(*) AS doses FROM d GROUP BY ALL
"""

CATCHMENT_AREAS = f"""
WITH RECURSIVE flows AS (
  SELECT p.municipio_fk AS origem, e.municipio_fk AS destino, count(*) AS doses
  FROM ({FACT_APLICACAO}) a JOIN ({ENTITY_PACIENTE}) p ON p.id = a.paciente_fk JOIN ({ENTITY_ESTABELECIMENTO}) e ON e.id = a.estabelecimento_fk
  WHERE p.municipio_fk IS NOT NULL AND e.municipio_fk IS NOT NULL GROUP BY ALL
),
size AS (SELECT municipio, sum(doses) AS n FROM (SELECT destino AS municipio, doses FROM flows UNION ALL SELECT origem, 0 FROM flows) GROUP BY ALL),
goal AS (SELECT origem, destino FROM flows WHERE origem <> destino QUALIFY row_number() OVER (PARTITION BY origem ORDER BY doses DESC, destino) = 1),
up AS (SELECT s.municipio, CASE WHEN t.n > s.n OR (t.n = s.n AND t.municipio < s.municipio) THEN t.municipio END AS pertence_a
       FROM size s LEFT JOIN goal g ON g.origem = s.municipio LEFT JOIN size t ON t.municipio = g.destino),
way AS (SELECT municipio, municipio AS centro, 0 AS passos FROM up
        UNION ALL SELECT w.municipio, u.pertence_a, w.passos + 1 FROM way w JOIN up u ON u.municipio = w.centro WHERE u.pertence_a IS NOT NULL)
SELECT u.municipio, m.nome, u.pertence_a, w.centro, w.passos
FROM (SELECT * FROM way QUALIFY row_number() OVER (PARTITION BY municipio ORDER BY passos DESC) = 1) w
JOIN up u USING (municipio) LEFT JOIN ({DIM_MUNICIPIO}) m ON m.codigo = u.municipio
"""
