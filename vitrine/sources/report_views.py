"""The six reports as SQL over the published cleansed tables, for lasting views.

They give the same rows as the functions in ``vitrine.plans.reports``. Days are
UTC days, whatever the reader's time zone, and today is the day of reading.
``{silver}`` stands for the layer of the cleansed tables.
"""

from __future__ import annotations

from vitrine.functions.labels import STOCK_HIGH, STOCK_LOW, STOCK_MEDIUM, STOCK_OUT, TIER_HIGH, TIER_LOW, TIER_MEDIUM, TIER_NONE


def _day(instant: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_micros({instant}) / 86400000000) AS INT))"


_SOLD = "{silver}.transacoes WHERE status = 'completed'"
_TODAY = _day("current_timestamp()")

REPORT_VIEWS = {
    "resumo_clientes": f"""
WITH compras AS (
  SELECT id_cliente, count(*) AS n, sum(valor_total) AS gasto, avg(valor_total) AS media, max(data_transacao) AS ultima, min(data_transacao) AS primeira
  FROM {_SOLD} GROUP BY id_cliente)
SELECT id_cliente, nome, email, cidade, estado, segmento_cliente, data_cadastro, coalesce(n, 0) AS total_transacoes,
  coalesce(gasto, 0) AS valor_total_gasto, media AS valor_medio_transacao, ultima AS ultima_transacao, primeira AS primeira_transacao
FROM {{silver}}.clientes LEFT JOIN compras USING (id_cliente)""",
    "performance_produtos": f"""
WITH vendas AS (
  SELECT id_produto, count(*) AS n, sum(quantidade) AS unidades, sum(valor_total) AS receita, avg(preco_unitario) AS media, max(data_transacao) AS ultima
  FROM {_SOLD} GROUP BY id_produto)
SELECT id_produto, nome, categoria, subcategoria, preco, custo, margem_lucro, quantidade_estoque, fornecedor, coalesce(n, 0) AS total_vendas,
  coalesce(unidades, 0) AS quantidade_vendida, coalesce(receita, 0) AS receita_total, media AS preco_medio_vendido, ultima AS ultima_venda
FROM {{silver}}.produtos LEFT JOIN vendas USING (id_produto)""",
    "vendas_por_categoria": f"""
WITH vendas AS (SELECT id_produto, id_cliente, quantidade, valor_total FROM {_SOLD})
SELECT categoria, subcategoria, count(*) AS total_transacoes, sum(quantidade) AS quantidade_total_vendida, sum(valor_total) AS receita_total,
  avg(valor_total) AS valor_medio_transacao, count(DISTINCT id_cliente) AS clientes_unicos
FROM vendas JOIN {{silver}}.produtos USING (id_produto) GROUP BY categoria, subcategoria""",
    "vendas_diarias": f"""
WITH vendas AS (SELECT {_day("data_transacao")} AS data_venda, id_cliente, quantidade, valor_total FROM {_SOLD})
SELECT data_venda, count(*) AS total_transacoes, count(DISTINCT id_cliente) AS clientes_unicos, sum(valor_total) AS receita_total,
  sum(quantidade) AS itens_totais_vendidos, avg(valor_total) AS valor_medio_transacao
FROM vendas GROUP BY data_venda""",
    "valor_vida_cliente": f"""
WITH compras AS (
  SELECT id_cliente, count(*) AS n, sum(valor_total) AS gasto, avg(valor_total) AS media, max(data_transacao) AS ultima FROM {_SOLD} GROUP BY id_cliente),
clientes AS (SELECT id_cliente, nome, segmento_cliente, data_cadastro, coalesce(n, 0) AS n, coalesce(gasto, 0) AS gasto, media, ultima
  FROM {{silver}}.clientes LEFT JOIN compras USING (id_cliente))
SELECT id_cliente, nome, segmento_cliente, data_cadastro, n AS numero_transacoes, gasto AS valor_vida, media AS valor_medio_pedido, ultima AS ultima_compra,
  CAST(datediff({_TODAY}, data_cadastro) AS BIGINT) AS dias_desde_cadastro, CAST(datediff({_TODAY}, {_day("ultima")}) AS BIGINT) AS dias_desde_ultima_compra,
  CASE WHEN n > 10 THEN '{TIER_HIGH}' WHEN n > 5 THEN '{TIER_MEDIUM}' WHEN n > 0 THEN '{TIER_LOW}' ELSE '{TIER_NONE}' END AS segmento_valor_cliente
FROM clientes""",
    "status_inventario": f"""
WITH recentes AS (
  SELECT id_produto, sum(quantidade) AS unidades FROM {_SOLD} AND {_day("data_transacao")} >= date_sub({_TODAY}, 30) GROUP BY id_produto)
SELECT id_produto, nome, categoria, quantidade_estoque, fornecedor,
  CASE WHEN quantidade_estoque = 0 THEN '{STOCK_OUT}' WHEN quantidade_estoque <= 10 THEN '{STOCK_LOW}' WHEN quantidade_estoque <= 50 THEN '{STOCK_MEDIUM}'
    ELSE '{STOCK_HIGH}' END AS status_estoque, coalesce(unidades, 0) AS vendido_ultimos_30_dias
FROM {{silver}}.produtos LEFT JOIN recentes USING (id_produto)""",
}
