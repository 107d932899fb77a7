"""Entity contracts: the fields of each record section and their types.

One contract per entity drives JSON extraction, record checks, raw-table
columns and cleansed-table columns. Field names are the Portuguese names of the
upload format, which is the data contract shared with the senders.
"""

from __future__ import annotations

from dataclasses import dataclass

STRING, LONG, DOUBLE, DATE, TIMESTAMP = "string", "bigint", "double", "date", "timestamp"

LINEAGE = ("carregado_em", "_load_id", "_source_file", "_file_mtime", "_source_pos")
LINEAGE_TYPES = {"carregado_em": TIMESTAMP, "_load_id": LONG, "_source_file": STRING,
                 "_file_mtime": TIMESTAMP, "_source_pos": LONG}
# Newest first: the load instant, then the file's modification time, then the
# file name and the record's position in its section.
NEWEST_FIRST = ("carregado_em", "_file_mtime", "_source_file", "_source_pos")


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    required: bool


@dataclass(frozen=True)
class Entity:
    section: str          # key of the record array in an upload envelope
    table: str            # raw table name
    key: str              # business key
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.kind}" for f in self.fields)

    @property
    def raw_columns(self) -> list[str]:
        return self.names + list(LINEAGE)

    @property
    def raw_ddl(self) -> str:
        return self.ddl + ", " + ", ".join(f"{c} {LINEAGE_TYPES[c]}" for c in LINEAGE)


CUSTOMERS = Entity("clientes", "bronze_clientes", "id_cliente", (
    Field("id_cliente", STRING, True),
    Field("nome", STRING, True),
    Field("email", STRING, True),
    Field("telefone", STRING, False),
    Field("endereco", STRING, False),
    Field("cidade", STRING, False),
    Field("estado", STRING, False),
    Field("pais", STRING, False),
    Field("data_cadastro", DATE, True),
    Field("segmento_cliente", STRING, False),
))

PRODUCTS = Entity("produtos", "bronze_produtos", "id_produto", (
    Field("id_produto", STRING, True),
    Field("nome", STRING, True),
    Field("categoria", STRING, True),
    Field("subcategoria", STRING, False),
    Field("preco", DOUBLE, True),
    Field("custo", DOUBLE, False),
    Field("quantidade_estoque", LONG, True),
    Field("fornecedor", STRING, False),
    Field("criado_em", TIMESTAMP, True),
))

TRANSACTIONS = Entity("transacoes", "bronze_transacoes", "id_transacao", (
    Field("id_transacao", STRING, True),
    Field("id_cliente", STRING, True),
    Field("id_produto", STRING, True),
    Field("quantidade", LONG, True),
    Field("preco_unitario", DOUBLE, True),
    Field("valor_total", DOUBLE, True),
    Field("data_transacao", TIMESTAMP, True),
    Field("status", STRING, True),
    Field("metodo_pagamento", STRING, False),
))

ENTITIES = (CUSTOMERS, PRODUCTS, TRANSACTIONS)

# Cleansed tables: the entity's fields (products add the margin) and the refresh stamp.
CLEAN_CUSTOMER_COLUMNS = CUSTOMERS.names + ["atualizado_em"]
CLEAN_PRODUCT_COLUMNS = PRODUCTS.names + ["margem_lucro", "atualizado_em"]
CLEAN_TRANSACTION_COLUMNS = TRANSACTIONS.names + ["atualizado_em"]

# Sale statuses a cleansed sale may carry.
STATUSES = ("completed", "pending", "cancelled")
COMPLETED = "completed"
