"""The cleaned layer: landed rows de-duplicated, typed where a schema is fixed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tribuna.functions.columns import date_prefix, json_text, parse_local_minutes, parse_local_seconds, stamp
from tribuna.functions.schemas import EXPENSE_PAYLOAD, JSON_OPTIONS, VOTE_PAYLOAD

# Cleaned expense columns: (output name, payload field), in output order.
EXPENSE_FIELDS = [
    ("ano", "ano"), ("mes", "mes"), ("tipo_despesa", "tipoDespesa"),
    ("cod_documento", "codDocumento"), ("tipo_documento", "tipoDocumento"),
    ("cod_tipo_documento", "codTipoDocumento"), ("dt_documento", "dataDocumento"),
    ("num_documento", "numDocumento"), ("vl_documento", "valorDocumento"),
    ("url_documento", "urlDocumento"), ("nm_fornecedor", "nomeFornecedor"),
    ("nr_cnpj_cpf", "cnpjCpfFornecedor"), ("vl_liquido", "valorLiquido"),
    ("vl_glosa", "valorGlosa"), ("cod_lote", "codLote"), ("parcela", "parcela"),
]
EXPENSE_IDENTITY = ["id_deputado"] + [name for name, _ in EXPENSE_FIELDS]
EXPENSE_COLUMNS = EXPENSE_IDENTITY + ["dt_ingestao"]


def serialize_nested(df: DataFrame) -> DataFrame:
    """Turn every top-level struct, array or map column into JSON text (null stays null)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(json_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def clean_entity(raw: DataFrame, processed_at) -> DataFrame:
    """Nested values as JSON text, whole-row repeats removed, plus ``dt_processamento``."""
    return serialize_nested(raw).dropDuplicates().withColumn("dt_processamento", stamp(processed_at))


def clean_envelopes(envelopes: DataFrame, processed_at) -> DataFrame:
    """Whole-row repeats of envelopes removed, payloads kept as text, plus ``dt_processamento``."""
    return envelopes.dropDuplicates().withColumn("dt_processamento", stamp(processed_at))


def parse_json(text: str | Column, schema: T.DataType) -> Column:
    """Parse a text that is one JSON object, with white space around it at most; anything else gives null.

    Read as the first of two elements of an array, an object followed by other text is invalid instead of cut short.
    """
    column = F.col(text) if isinstance(text, str) else text
    parsed = F.from_json(F.concat(F.lit("["), column, F.lit(",null]")), T.ArrayType(schema), JSON_OPTIONS)
    return F.transform(F.array(parsed), lambda found: F.when((F.size(found) == 2) & found[1].isNull(), found[0]))[0]


def sent_as_text(text: str, *fields: str) -> Column:
    """Whether the JSON object in column ``text`` gives any of ``fields`` as a string."""
    return F.col(text).rlike(f'"(?:{"|".join(fields)})"\\s*:\\s*"')


def typed_expense_rows(envelopes: DataFrame) -> DataFrame:
    """One typed row per envelope (no de-duplication).

    Keys are case-sensitive, a wrong type nulls that field, and text that is
    not a JSON object nulls every field while keeping the row.
    """
    p = parse_json("payload_json", EXPENSE_PAYLOAD).alias("p")
    amounts = [f.name for f in EXPENSE_PAYLOAD if isinstance(f.dataType, T.DecimalType)]
    # Amounts are rarely sent as text: one search clears most payloads, and only the others are looked at by field.
    any_text = sent_as_text("payload_json", *amounts)
    parsed = envelopes.select("id_deputado", "dt_ingestao", p, F.when(any_text, F.col("payload_json")).alias("_suspect"))
    cols = [F.col("id_deputado").cast("long").alias("id_deputado")]
    for name, field in EXPENSE_FIELDS:
        c = F.col(f"p.{field}")
        if name == "dt_documento":
            c = date_prefix(c)
        elif field in amounts:
            c = F.when(F.col("_suspect").isNull() | ~sent_as_text("_suspect", field), c)
        cols.append(c.alias(name))
    return parsed.select(*cols, F.col("dt_ingestao"))


def clean_expenses(envelopes: DataFrame) -> DataFrame:
    """One row per distinct expense identity (member and the 16 fields, nulls equal).

    ``dt_ingestao`` is the earliest load of the identity, so replays collapse.
    Partial aggregation removes repeats before the shuffle.
    """
    typed = typed_expense_rows(envelopes)
    return (typed.groupBy(*EXPENSE_IDENTITY).agg(F.min("dt_ingestao").alias("dt_ingestao"))
            .select(*EXPENSE_COLUMNS))


def typed_votes(envelopes: DataFrame) -> DataFrame:
    """One typed row per distinct (ballot, payload) of vote envelopes."""
    p = parse_json("payload_json", VOTE_PAYLOAD)
    return (envelopes.select("id_votacao", "payload_json").distinct()
            .select("id_votacao", p.alias("p"))
            .select(
                "id_votacao",
                F.col("p.deputado_.id").alias("id_deputado"),
                F.col("p.deputado_.nome").alias("nome"),
                F.col("p.deputado_.siglaPartido").alias("sigla_partido"),
                F.col("p.deputado_.siglaUf").alias("sigla_uf"),
                F.col("p.tipoVoto").alias("tipo_voto"),
                parse_local_seconds(F.col("p.dataRegistroVoto")).alias("dt_registro_voto"),
            ))


def latest_votes(envelopes: DataFrame) -> DataFrame:
    """Each member's vote per ballot: the envelope with the greatest load time, then payload text.

    Unparseable payloads and null member ids are left out. Returns
    id_votacao, id_deputado, tipo_voto, sigla_partido, sigla_uf, dt_registro.
    """
    p = parse_json("payload_json", VOTE_PAYLOAD)
    rows = (envelopes.select("id_votacao", "payload_json", "dt_ingestao", p.alias("p"))
            .where(F.col("p").isNotNull() & F.col("p.deputado_.id").isNotNull()))
    best = F.max_by(F.struct(F.col("p.tipoVoto").alias("tipo_voto"),
                             F.col("p.deputado_.siglaPartido").alias("sigla_partido"),
                             F.col("p.deputado_.siglaUf").alias("sigla_uf"),
                             F.col("p.dataRegistroVoto").alias("dt_registro")),
                    F.struct("dt_ingestao", "payload_json"))
    return (rows.groupBy("id_votacao", F.col("p.deputado_.id").alias("id_deputado"))
            .agg(best.alias("v"))
            .select("id_votacao", "id_deputado", "v.tipo_voto", "v.sigla_partido", "v.sigla_uf", "v.dt_registro"))


def inquiry_events(raw_events: DataFrame, types=(4, 20)) -> DataFrame:
    """One row per sitting and hosting inquiry body (body types 4 and 20), distinct."""
    body = F.explode("orgaos").alias("o")
    return (raw_events.select("*", body)
            .where(F.col("o.codTipoOrgao").isin(*types))
            .select(
                F.col("id").alias("id_evento"), "descricao", "descricaoTipo",
                parse_local_minutes("dataHoraInicio").alias("dt_inicio"),
                parse_local_minutes("dataHoraFim").alias("dt_fim"),
                "situacao", json_text("localCamara").alias("localCamara"), "localExterno", "uri", "urlRegistro",
                F.col("o.id").cast("string").alias("id_orgao"), F.col("o.nome").alias("nome_orgao"),
                F.col("o.sigla").alias("sigla_orgao"), F.col("o.codTipoOrgao").cast("string").alias("cod_tipo_orgao"),
            ).distinct())


def events_with_body_type(raw_events: DataFrame, code: int = 4) -> DataFrame:
    """Raw sittings hosted by at least one body of type ``code``; each row once, repeats kept."""
    return raw_events.where(F.exists("orgaos", lambda o: o["codTipoOrgao"] == F.lit(code)))


def expense_lookup(expenses: DataFrame, member_id: int, document_code: str, limit: int = 100) -> DataFrame:
    """Cleaned expenses of one member with one document code, at most ``limit`` rows."""
    return (expenses.where((F.col("id_deputado") == F.lit(member_id)) &
                           (F.col("cod_documento") == F.lit(document_code)))
            .limit(limit))


def malformed_payloads(expense: DataFrame, vote: DataFrame, membership: DataFrame) -> DataFrame:
    """Envelopes whose payload is not a JSON object, one row per envelope row, repeats kept.

    A payload is accepted when strict parsing to a string map succeeds, which
    requires an object at the top.
    """
    def bad(df: DataFrame, source: str, key: str) -> DataFrame:
        parsed = parse_json("payload_json", T.MapType(T.StringType(), T.StringType()))
        return (df.where(parsed.isNull())
                .select(F.lit(source).alias("source"), F.col(key).cast("string").alias("envelope_key"),
                        "dt_ingestao", "payload_json"))
    return (bad(expense, "expense", "id_deputado")
            .unionByName(bad(vote, "vote", "id_votacao"))
            .unionByName(bad(membership, "membership", "id_frente")))
