"""Expected-result SQL (DuckDB dialect) for the loading and refresh jobs whose result SQL can state."""

SELECT_LANDING_FILES_SQL = """
SELECT nome_arquivo, nome_arquivo LIKE '%.json' AS aceito, count(*) AS avisos, min(recebido_em) AS primeiro_aviso
FROM arquivos_recebidos GROUP BY 1"""

REFRESH_SILVER_SQL = """
SELECT 'clientes' AS tabela, count(*) AS linhas FROM silver_clientes
UNION ALL SELECT 'produtos', count(*) FROM silver_produtos
UNION ALL SELECT 'transacoes', count(*) FROM silver_transacoes"""

REFRESH_AFTER_FAILURE_SQL = REFRESH_SILVER_SQL

PUBLISH_VIEWS_SQL = """
SELECT * FROM (VALUES ('resumo_clientes'), ('performance_produtos'), ('vendas_por_categoria'),
                      ('vendas_diarias'), ('valor_vida_cliente'), ('status_inventario')) AS v(view_name)"""

#: With the default period of 365 days before the newest load.
ERASE_INACTIVE_CUSTOMERS_SQL = """
WITH c AS (SELECT CAST(now AT TIME ZONE 'UTC' AS DATE) - 365 AS dia FROM (
  SELECT greatest((SELECT max(carregado_em) FROM bronze_clientes), (SELECT max(carregado_em) FROM bronze_produtos), (SELECT max(carregado_em) FROM bronze_transacoes)) AS now)),
a AS (SELECT id_cliente FROM bronze_clientes, c WHERE data_cadastro >= dia
      UNION SELECT id_cliente FROM bronze_transacoes, c WHERE CAST(data_transacao AT TIME ZONE 'UTC' AS DATE) >= dia)
SELECT b.id_cliente, CASE WHEN a.id_cliente IS NULL AND nome IS NOT NULL THEN '' ELSE nome END AS nome,
       CASE WHEN a.id_cliente IS NULL AND email IS NOT NULL THEN '' ELSE email END AS email,
       CASE WHEN a.id_cliente IS NOT NULL THEN telefone END AS telefone, CASE WHEN a.id_cliente IS NOT NULL THEN endereco END AS endereco,
       cidade, estado, pais, data_cadastro, segmento_cliente, carregado_em, _load_id, _source_file, _file_mtime, _source_pos
FROM bronze_clientes b LEFT JOIN a ON b.id_cliente = a.id_cliente"""
