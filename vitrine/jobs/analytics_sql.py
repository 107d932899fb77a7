"""Expected-result SQL (DuckDB dialect) stating what the analysis jobs return.

The statements read the raw tables under their own names, and the cleansed
tables as ``silver_clientes``, ``silver_produtos`` and ``silver_transacoes``.
``completed`` holds the completed sales, and ``params`` the newest load instant
(``now``) and its UTC day (``as_of``). Parameters follow the jobs: ``cutoff`` is 60 days before the newest load, tier migration compares
the report day with the day a year earlier.
"""

# Characters removed by trimming: Unicode White_Space (see functions.text).
_WS = "||".join(f"chr({c})" for c in (*range(9, 14), 32, 133, 160, 5760, *range(0x2000, 0x200B), 8232, 8233, 8239, 8287, 12288))


def _day(col: str) -> str:
    return f"CAST({col} AT TIME ZONE 'UTC' AS DATE)"


def _month(col: str) -> str:
    return f"CAST(date_trunc('month', {col}) AS DATE)"


_NOW = "(SELECT now FROM params)"
_AS_OF = "(SELECT as_of FROM params)"
_CUTOFF = f"({_NOW} - INTERVAL 60 DAY)"

ORPHAN_TRANSACTIONS_SQL = """
SELECT t.id_transacao, t.id_cliente, t.id_produto, t.status, t.valor_total, t.data_transacao,
       c.id_cliente IS NULL AS cliente_desconhecido, p.id_produto IS NULL AS produto_desconhecido
FROM silver_transacoes t LEFT JOIN silver_clientes c ON t.id_cliente = c.id_cliente
LEFT JOIN silver_produtos p ON t.id_produto = p.id_produto
WHERE c.id_cliente IS NULL OR p.id_produto IS NULL"""

STATUS_BY_DAY_SQL = f"""
SELECT {_day('data_transacao')} AS data_venda, status, count(*) AS transacoes, sum(valor_total) AS valor,
       count(DISTINCT id_cliente) AS clientes
FROM silver_transacoes GROUP BY 1, 2"""

PAYMENT_METHOD_SALES_SQL = """
SELECT metodo_pagamento, count(*) AS total_transacoes, sum(valor_total) AS receita_total,
       avg(valor_total) AS valor_medio_transacao, count(DISTINCT id_cliente) AS clientes_unicos
FROM completed GROUP BY 1"""

SUPPLIER_PERFORMANCE_SQL = """
SELECT p.fornecedor, count(DISTINCT t.id_produto) AS produtos_vendidos, count(*) AS total_transacoes,
       CAST(sum(t.quantidade) AS BIGINT) AS quantidade_vendida, sum(t.valor_total) AS receita_total,
       count(DISTINCT t.id_cliente) AS clientes_unicos
FROM completed t JOIN silver_produtos p ON t.id_produto = p.id_produto GROUP BY 1"""

_PERFORMANCE = """
perf AS (
  SELECT p.id_produto, p.nome, p.categoria, p.preco, count(t.id_transacao) AS total_vendas,
         CAST(coalesce(sum(t.quantidade), 0) AS BIGINT) AS quantidade_vendida,
         coalesce(sum(t.valor_total), 0) AS receita_total, avg(t.preco_unitario) AS preco_medio_vendido
  FROM silver_produtos p LEFT JOIN completed t ON p.id_produto = t.id_produto GROUP BY ALL
)"""

TOP_PRODUCTS_PER_CATEGORY_SQL = "WITH" + _PERFORMANCE + """
SELECT categoria, posicao, id_produto, nome, receita_total, quantidade_vendida FROM (
  SELECT *, row_number() OVER (PARTITION BY categoria ORDER BY receita_total DESC, id_produto ASC) AS posicao
  FROM perf WHERE total_vendas > 0) WHERE posicao <= 5"""

PRICE_REALIZATION_SQL = "WITH" + _PERFORMANCE + """
SELECT id_produto, preco, preco_medio_vendido, receita_total / quantidade_vendida AS preco_medio_ponderado,
       1 - preco_medio_vendido / preco AS desconto_medio
FROM perf WHERE total_vendas > 0"""

CATEGORY_GROSS_PROFIT_SQL = """
SELECT p.categoria, sum(t.valor_total) AS receita_total,
       coalesce(sum(CASE WHEN p.custo IS NOT NULL THEN t.quantidade * p.custo END), 0) AS custo_total,
       coalesce(sum(CASE WHEN p.custo IS NOT NULL THEN t.valor_total - t.quantidade * p.custo END), 0) AS lucro_bruto,
       sum(CASE WHEN p.custo IS NOT NULL THEN t.valor_total - t.quantidade * p.custo END)
         / nullif(sum(CASE WHEN p.custo IS NOT NULL THEN t.valor_total END), 0) AS margem_bruta,
       count(*) FILTER (WHERE p.custo IS NULL) AS vendas_sem_custo
FROM completed t JOIN silver_produtos p ON t.id_produto = p.id_produto GROUP BY 1"""

MONTHLY_CATEGORY_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(categoria) = 0 THEN 'categoria' WHEN grouping(mes) = 0 THEN 'mes' ELSE 'total' END AS nivel,
       mes, categoria, count(*) AS total_transacoes, sum(valor_total) AS receita_total,
       CAST(sum(quantidade) AS BIGINT) AS quantidade
FROM (SELECT {_month(_day('t.data_transacao'))} AS mes, p.categoria, t.valor_total, t.quantidade
      FROM completed t JOIN silver_produtos p ON t.id_produto = p.id_produto)
GROUP BY ROLLUP (mes, categoria)"""

COHORT_RETENTION_SQL = f"""WITH
coh AS (SELECT id_cliente, {_month('data_cadastro')} AS coorte FROM silver_clientes),
act AS (
  SELECT DISTINCT c.coorte, c.id_cliente,
         (year(m.mes) - year(c.coorte)) * 12 + month(m.mes) - month(c.coorte) AS mes_relativo
  FROM (SELECT id_cliente, {_month(_day('data_transacao'))} AS mes FROM completed) m
  JOIN coh c ON m.id_cliente = c.id_cliente
)
SELECT a.coorte, CAST(a.mes_relativo AS BIGINT) AS mes_relativo, count(*) AS clientes_ativos,
       s.n AS tamanho_coorte, count(*) / s.n AS taxa
FROM act a JOIN (SELECT coorte, count(*) AS n FROM coh GROUP BY 1) s ON a.coorte = s.coorte
WHERE a.mes_relativo >= 0 GROUP BY a.coorte, a.mes_relativo, s.n"""

FIRST_PURCHASE_LATENCY_SQL = f"""
SELECT c.id_cliente, c.data_cadastro, min(t.data_transacao) AS primeira_compra,
       CAST({_day('min(t.data_transacao)')} - c.data_cadastro AS BIGINT) AS dias_ate_primeira_compra
FROM silver_clientes c JOIN completed t ON c.id_cliente = t.id_cliente GROUP BY 1, 2"""

REPEAT_PURCHASE_RATE_SQL = f"""
SELECT c.segmento_cliente, count(*) AS clientes_com_compra, count(*) FILTER (WHERE d.dias >= 2) AS clientes_recorrentes,
       (count(*) FILTER (WHERE d.dias >= 2)) / count(*) AS taxa_recompra
FROM silver_clientes c JOIN (SELECT id_cliente, count(DISTINCT {_day('data_transacao')}) AS dias FROM completed GROUP BY 1) d
  ON c.id_cliente = d.id_cliente
GROUP BY 1"""

_TIER = "CASE WHEN {n} > 10 THEN 'Alto Valor' WHEN {n} > 5 THEN 'Valor Médio' WHEN {n} > 0 THEN 'Baixo Valor' ELSE 'Sem Compras' END"

TIER_MIGRATION_SQL = f"""
SELECT {_TIER.format(n='n1')} AS segmento_antes, {_TIER.format(n='n2')} AS segmento_depois, count(*) AS clientes
FROM (
  SELECT c.id_cliente,
         count(t.id_transacao) FILTER (WHERE {_day('t.data_transacao')} <= CAST({_AS_OF} - INTERVAL 365 DAY AS DATE)) AS n1,
         count(t.id_transacao) FILTER (WHERE {_day('t.data_transacao')} <= {_AS_OF}) AS n2
  FROM silver_clientes c LEFT JOIN completed t ON c.id_cliente = t.id_cliente GROUP BY 1
) GROUP BY 1, 2"""

RFM_SCORES_SQL = f"""WITH
b AS (
  SELECT c.id_cliente, CAST({_AS_OF} - {_day('max(t.data_transacao)')} AS BIGINT) AS recencia_dias,
         count(*) AS frequencia, sum(t.valor_total) AS valor
  FROM silver_clientes c JOIN completed t ON c.id_cliente = t.id_cliente GROUP BY 1
)
SELECT id_cliente, recencia_dias, frequencia, valor,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY -recencia_dias) - 1) / count(*) OVER ()) AS BIGINT) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequencia) - 1) / count(*) OVER ()) AS BIGINT) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY round(valor * 100) / 100) - 1) / count(*) OVER ()) AS BIGINT) AS m_score
FROM b"""

CUSTOMER_SPEND_RANK_SQL = """WITH
s AS (
  SELECT c.id_cliente, c.nome, count(t.id_transacao) AS total_transacoes,
         coalesce(sum(t.valor_total), 0) AS valor_total_gasto
  FROM silver_clientes c LEFT JOIN completed t ON c.id_cliente = t.id_cliente GROUP BY 1, 2
)
SELECT posicao, id_cliente, nome, total_transacoes, valor_total_gasto FROM (
  SELECT *, row_number() OVER (ORDER BY round(valor_total_gasto * 100) / 100 DESC, id_cliente ASC) AS posicao FROM s
) WHERE posicao <= 100"""

DUPLICATE_EMAILS_SQL = """
SELECT email, count(*) AS clientes, list_sort(list(id_cliente)) AS ids
FROM silver_clientes WHERE email <> '' GROUP BY 1 HAVING count(*) >= 2"""

_CUST_ATTRS = ["nome", "email", "telefone", "endereco", "cidade", "estado", "pais", "data_cadastro", "segmento_cliente"]

CUSTOMER_SCD2_HISTORY_SQL = f"""
WITH n AS (
  SELECT id_cliente, trim(nome, {_WS}) AS nome, lower(trim(email, {_WS})) AS email,
         trim(telefone, {_WS}) AS telefone, trim(endereco, {_WS}) AS endereco, trim(cidade, {_WS}) AS cidade,
         upper(trim(estado, {_WS})) AS estado, trim(pais, {_WS}) AS pais, data_cadastro,
         trim(segmento_cliente, {_WS}) AS segmento_cliente, carregado_em
  FROM bronze_clientes
  WHERE id_cliente IS NOT NULL AND nome IS NOT NULL AND email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_cliente, carregado_em
          ORDER BY _file_mtime DESC, _source_file DESC, _source_pos DESC) = 1
),
s AS (
  SELECT *, lag(carregado_em) OVER w IS NULL
            OR {' OR '.join(f'{a} IS DISTINCT FROM lag({a}) OVER w' for a in _CUST_ATTRS)} AS novo
  FROM n WINDOW w AS (PARTITION BY id_cliente ORDER BY carregado_em)
)
SELECT id_cliente, {', '.join(_CUST_ATTRS)}, carregado_em AS valido_de,
       lead(carregado_em) OVER (PARTITION BY id_cliente ORDER BY carregado_em) AS valido_ate,
       lead(carregado_em) OVER (PARTITION BY id_cliente ORDER BY carregado_em) IS NULL AS atual
FROM s WHERE novo"""

_INVENTORY = f"""
inv AS (
  SELECT p.id_produto, p.nome, p.categoria, p.fornecedor, p.quantidade_estoque,
         CASE WHEN p.quantidade_estoque = 0 THEN 'Esgotado' WHEN p.quantidade_estoque <= 10 THEN 'Estoque Baixo'
              WHEN p.quantidade_estoque <= 50 THEN 'Estoque Médio' ELSE 'Bem Estoqueado' END AS status_estoque,
         CAST(coalesce(sum(t.quantidade), 0) AS BIGINT) AS vendido_ultimos_30_dias
  FROM silver_produtos p LEFT JOIN completed t ON p.id_produto = t.id_produto
    AND {_day('t.data_transacao')} >= {_AS_OF} - INTERVAL 30 DAY
  GROUP BY ALL
)"""

STOCK_COVER_SQL = "WITH" + _INVENTORY + """
SELECT id_produto, quantidade_estoque, vendido_ultimos_30_dias,
       CASE WHEN vendido_ultimos_30_dias <> 0 THEN quantidade_estoque / (vendido_ultimos_30_dias / 30.0) END AS dias_cobertura
FROM inv"""

REORDER_ALERTS_SQL = "WITH" + _INVENTORY + """
SELECT id_produto, nome, categoria, fornecedor, quantidade_estoque, vendido_ultimos_30_dias, status_estoque,
       vendido_ultimos_30_dias - quantidade_estoque AS falta
FROM inv WHERE vendido_ultimos_30_dias > quantidade_estoque"""

LATE_ARRIVALS_SQL = f"""
SELECT data_venda, count(*) AS transacoes, count(*) FILTER (WHERE atraso > 7) AS atrasadas,
       max(atraso) AS atraso_maximo_dias
FROM (
  SELECT {_day('data_transacao')} AS data_venda,
         CAST({_day('carregado_em')} - {_day('data_transacao')} AS BIGINT) AS atraso
  FROM bronze_transacoes WHERE id_transacao IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_transacao
          ORDER BY carregado_em ASC, _file_mtime DESC, _source_file DESC, _source_pos DESC) = 1
) GROUP BY 1"""

_LOADS = """(SELECT _source_file, _load_id, carregado_em FROM bronze_clientes UNION
  SELECT _source_file, _load_id, carregado_em FROM bronze_produtos UNION
  SELECT _source_file, _load_id, carregado_em FROM bronze_transacoes)"""

REDELIVERED_FILES_SQL = f"""
SELECT _source_file, count(DISTINCT _load_id) AS cargas, min(carregado_em) AS primeira_carga,
       max(carregado_em) AS ultima_carga
FROM {_LOADS} GROUP BY 1 HAVING count(DISTINCT _load_id) > 1"""

BRONZE_LOAD_PROFILE_SQL = """
WITH per AS (
  SELECT 'c' AS e, _load_id, max(carregado_em) AS carregado_em, max(_source_file) AS _source_file,
         count(*) AS n, count(DISTINCT _source_pos) AS d FROM bronze_clientes GROUP BY 2
  UNION ALL
  SELECT 'p', _load_id, max(carregado_em), max(_source_file), count(*), count(DISTINCT _source_pos)
  FROM bronze_produtos GROUP BY 2
  UNION ALL
  SELECT 't', _load_id, max(carregado_em), max(_source_file), count(*), count(DISTINCT _source_pos)
  FROM bronze_transacoes GROUP BY 2
)
SELECT _load_id, max(carregado_em) AS carregado_em, max(_source_file) AS _source_file,
       CAST(coalesce(sum(d) FILTER (WHERE e = 'c'), 0) AS BIGINT) AS clientes,
       CAST(coalesce(sum(d) FILTER (WHERE e = 'p'), 0) AS BIGINT) AS produtos,
       CAST(coalesce(sum(d) FILTER (WHERE e = 't'), 0) AS BIGINT) AS transacoes,
       CAST(sum(n - d) AS BIGINT) AS linhas_repetidas
FROM per GROUP BY 1"""

STATUS_TRANSITIONS_SQL = f"""
WITH s AS (
  SELECT id_transacao, carregado_em, trim(status, {_WS}) AS status FROM bronze_transacoes
  WHERE id_transacao IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_transacao, carregado_em
          ORDER BY _file_mtime DESC, _source_file DESC, _source_pos DESC) = 1
),
p AS (
  SELECT id_transacao, lag(status) OVER w AS status_de, status AS status_para,
         lag(carregado_em) OVER w AS prev
  FROM s WINDOW w AS (PARTITION BY id_transacao ORDER BY carregado_em)
)
SELECT status_de, status_para, count(*) AS transicoes, count(DISTINCT id_transacao) AS transacoes
FROM p WHERE prev IS NOT NULL AND status_de IS DISTINCT FROM status_para GROUP BY 1, 2"""

LATEST_RAW_PER_KEY_SQL = """
SELECT id_transacao, id_cliente, id_produto, quantidade, preco_unitario, valor_total, data_transacao, status,
       metodo_pagamento, carregado_em, _load_id, _source_file, _file_mtime, _source_pos
FROM bronze_transacoes
QUALIFY row_number() OVER (PARTITION BY id_transacao
        ORDER BY carregado_em DESC, _file_mtime DESC, _source_file DESC, _source_pos DESC) = 1"""

NORMALIZE_CUSTOMER_TEXT_SQL = f"""
SELECT DISTINCT ON (_load_id, _source_pos) _load_id, _source_pos, id_cliente, trim(nome, {_WS}) AS nome,
       lower(trim(email, {_WS})) AS email, trim(telefone, {_WS}) AS telefone, trim(endereco, {_WS}) AS endereco,
       trim(cidade, {_WS}) AS cidade, upper(trim(estado, {_WS})) AS estado, trim(pais, {_WS}) AS pais,
       trim(segmento_cliente, {_WS}) AS segmento_cliente
FROM bronze_clientes"""

_R2_DIFF = "round(quantidade * preco_unitario * 100) / 100 - round(valor_total * 100) / 100"

TRANSACTION_RULE_FLAGS_SQL = f"""
SELECT _load_id, _source_pos, id_transacao, falta_chave, valor_invalido, status_invalido, nao_concilia,
       NOT (falta_chave OR valor_invalido OR status_invalido OR nao_concilia) AS valida
FROM (
  SELECT DISTINCT ON (_load_id, _source_pos) _load_id, _source_pos, id_transacao,
         id_transacao IS NULL OR id_cliente IS NULL OR id_produto IS NULL AS falta_chave,
         NOT coalesce(quantidade > 0 AND preco_unitario > 0 AND NOT isnan(preco_unitario)
                      AND valor_total > 0 AND NOT isnan(valor_total), false) AS valor_invalido,
         NOT coalesce(trim(status, {_WS}) IN ('completed', 'pending', 'cancelled'), false) AS status_invalido,
         NOT coalesce(abs({_R2_DIFF}) <= 0.01, false) AS nao_concilia
  FROM bronze_transacoes
)"""

AMOUNT_RECONCILIATION_SQL = f"""
SELECT DISTINCT ON (_load_id, _source_pos) _load_id, _source_pos, id_transacao,
       round(quantidade * preco_unitario * 100) / 100 AS valor_calculado, {_R2_DIFF} AS diferenca,
       coalesce(abs({_R2_DIFF}) <= 0.01, false) AS concilia
FROM bronze_transacoes
WHERE quantidade IS NOT NULL AND preco_unitario IS NOT NULL AND valor_total IS NOT NULL"""

PROFIT_MARGIN_SQL = """
SELECT DISTINCT ON (_load_id, _source_pos) _load_id, _source_pos, id_produto, preco, custo,
       CASE WHEN preco > 0 AND NOT isnan(preco) AND custo IS NOT NULL
            THEN round((preco - custo) / preco * 10000) / 10000 END AS margem_lucro
FROM bronze_produtos"""

CUSTOMER_IDENTITY_COMPONENTS_SQL = """WITH RECURSIVE
m AS (
  SELECT id_cliente, 'e:' || email AS link FROM silver_clientes WHERE email IS NOT NULL AND email <> ''
  UNION
  SELECT id_cliente, 'p:' || regexp_replace(telefone, '[^0-9]', '', 'g') FROM silver_clientes
  WHERE length(regexp_replace(telefone, '[^0-9]', '', 'g')) >= 8
),
e AS (SELECT DISTINCT x.id_cliente AS a, y.id_cliente AS b FROM m x JOIN m y ON x.link = y.link),
r(node, label) AS (
  SELECT id_cliente, id_cliente FROM silver_clientes
  UNION
  SELECT e.b, r.label FROM r JOIN e ON r.node = e.a
),
g AS (SELECT node AS id_cliente, min(label) AS id_grupo FROM r GROUP BY 1)
SELECT id_cliente, id_grupo, count(*) OVER (PARTITION BY id_grupo) AS tamanho_grupo FROM g"""

PRODUCT_CO_PURCHASE_SQL = """WITH
b AS (SELECT DISTINCT id_cliente, id_produto FROM completed)
SELECT x.id_produto AS produto_a, y.id_produto AS produto_b, count(*) AS clientes
FROM b x JOIN b y ON x.id_cliente = y.id_cliente AND x.id_produto < y.id_produto
GROUP BY 1, 2 HAVING count(*) >= 3"""

#: Pairs every change with every sale of its product.
PRICE_CHANGE_EFFECT_SQL = """
WITH loaded AS (
  SELECT id_produto, carregado_em, preco FROM bronze_produtos
  WHERE id_produto IS NOT NULL AND nome IS NOT NULL AND categoria IS NOT NULL AND preco > 0 AND NOT isnan(preco) AND quantidade_estoque >= 0
  QUALIFY row_number() OVER (PARTITION BY id_produto, carregado_em ORDER BY _file_mtime DESC, _source_file DESC, _source_pos DESC) = 1),
changes AS (
  SELECT id_produto, carregado_em AS alterado_em, lag(preco) OVER (PARTITION BY id_produto ORDER BY carregado_em) AS preco_antes, preco AS preco_depois
  FROM loaded QUALIFY preco_antes <> preco_depois),
spans AS (SELECT *, alterado_em - INTERVAL 720 HOUR AS de, alterado_em + INTERVAL 720 HOUR AS ate FROM changes)
SELECT id_produto, alterado_em, preco_antes, preco_depois,
  CAST(coalesce(sum(quantidade) FILTER (data_transacao >= de AND data_transacao < alterado_em), 0) AS BIGINT) AS unidades_antes,
  CAST(coalesce(sum(quantidade) FILTER (data_transacao >= alterado_em AND data_transacao < ate), 0) AS BIGINT) AS unidades_depois,
  coalesce(sum(valor_total) FILTER (data_transacao >= de AND data_transacao < alterado_em), 0) AS receita_antes,
  coalesce(sum(valor_total) FILTER (data_transacao >= alterado_em AND data_transacao < ate), 0) AS receita_depois
FROM spans LEFT JOIN completed USING (id_produto) GROUP BY id_produto, alterado_em, preco_antes, preco_depois"""


def _in_force(table: str, key: str, valid: str) -> str:
    return f"""
  SELECT t.id_transacao, v.* EXCLUDE ({key}) FROM silver_transacoes t JOIN {table} v ON t.{key} = v.{key} WHERE {valid}
  QUALIFY row_number() OVER (PARTITION BY t.id_transacao ORDER BY v.carregado_em <= t.data_transacao DESC,
    CASE WHEN v.carregado_em <= t.data_transacao THEN -epoch_us(v.carregado_em) ELSE epoch_us(v.carregado_em) END,
    v._file_mtime DESC, v._source_file DESC, v._source_pos DESC) = 1"""


SALES_AS_SOLD_SQL = f"""
WITH c AS ({_in_force("bronze_clientes", "id_cliente", "v.nome IS NOT NULL AND v.email IS NOT NULL")}),
p AS ({_in_force("bronze_produtos", "id_produto", "v.nome IS NOT NULL AND v.categoria IS NOT NULL AND v.preco > 0 AND NOT isnan(v.preco) AND v.quantidade_estoque >= 0")})
SELECT t.id_transacao, t.id_cliente, t.id_produto, t.data_transacao, t.status, t.quantidade, t.valor_total,
       trim(c.segmento_cliente, {_WS}) AS segmento_cliente, upper(trim(c.estado, {_WS})) AS estado, c.carregado_em AS cliente_versao_em,
       trim(p.categoria, {_WS}) AS categoria, p.preco AS preco_tabela, p.custo, p.carregado_em AS produto_versao_em
FROM silver_transacoes t LEFT JOIN c USING (id_transacao) LEFT JOIN p USING (id_transacao)"""

ACTIVE_CUSTOMERS_SQL = f"""
WITH s AS (SELECT DISTINCT {_day("data_transacao")} AS dia, id_cliente FROM completed)
SELECT d.dia AS data_venda, count(DISTINCT s.id_cliente) FILTER (s.dia = d.dia) AS ativos_dia,
       count(DISTINCT s.id_cliente) FILTER (s.dia > d.dia - 7) AS ativos_7_dias, count(DISTINCT s.id_cliente) AS ativos_30_dias
FROM (SELECT DISTINCT dia FROM s) d JOIN s ON s.dia <= d.dia AND s.dia > d.dia - 30 GROUP BY d.dia"""
