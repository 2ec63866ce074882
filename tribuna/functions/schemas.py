"""Schemas of the JSON payloads kept as text in the landed envelopes.

Declaring them keeps parsing free of inference and lets the optimiser prune
fields that a query does not read.
"""

from pyspark.sql import types as T

EXPENSE_PAYLOAD = T.StructType([
    T.StructField("ano", T.IntegerType()),
    T.StructField("mes", T.IntegerType()),
    T.StructField("tipoDespesa", T.StringType()),
    T.StructField("codDocumento", T.StringType()),
    T.StructField("tipoDocumento", T.StringType()),
    T.StructField("codTipoDocumento", T.LongType()),
    T.StructField("dataDocumento", T.StringType()),
    T.StructField("numDocumento", T.StringType()),
    T.StructField("valorDocumento", T.DecimalType(18, 2)),
    T.StructField("urlDocumento", T.StringType()),
    T.StructField("nomeFornecedor", T.StringType()),
    T.StructField("cnpjCpfFornecedor", T.StringType()),
    T.StructField("valorLiquido", T.DecimalType(18, 2)),
    T.StructField("valorGlosa", T.DecimalType(18, 2)),
    T.StructField("numRessarcimento", T.StringType()),
    T.StructField("codLote", T.LongType()),
    T.StructField("parcela", T.LongType()),
])

MEMBER_REF = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("uri", T.StringType()),
    T.StructField("nome", T.StringType()),
    T.StructField("siglaPartido", T.StringType()),
    T.StructField("uriPartido", T.StringType()),
    T.StructField("siglaUf", T.StringType()),
    T.StructField("idLegislatura", T.LongType()),
    T.StructField("urlFoto", T.StringType()),
    T.StructField("email", T.StringType()),
])

VOTE_PAYLOAD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("uriVotacao", T.StringType()),
    T.StructField("tipoVoto", T.StringType()),
    T.StructField("dataRegistroVoto", T.StringType()),
    T.StructField("deputado_", MEMBER_REF),
])

MEMBERSHIP_PAYLOAD = T.StructType(MEMBER_REF.fields + [
    T.StructField("titulo", T.StringType()),
    T.StructField("codTitulo", T.LongType()),
])

BILL_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("uri", T.StringType()),
    T.StructField("siglaTipo", T.StringType()),
    T.StructField("codTipo", T.LongType()),
    T.StructField("numero", T.LongType()),
    T.StructField("ano", T.LongType()),
    T.StructField("ementa", T.StringType()),
])

LINK = T.StructType([T.StructField("rel", T.StringType()), T.StructField("href", T.StringType())])

# Strict JSON: no single quotes, no NaN or Infinity.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

LEDGER = T.StructType([
    T.StructField("execution_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("execution_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("error_message", T.StringType()),
])
