"""Data model: the flat dose record and the 20 warehouse tables, declared as data.

One ``TableSpec`` per warehouse table drives the normaliser, the key checks and the
writer, so the generic operators never name a vaccine field themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 51 record fields that the loads use, named exactly as the public feed names them
# (including its misspelling ``nome_fantasia_estalecimento``), in the feed's order.
RECORD_FIELDS: tuple[str, ...] = (
    "codigo_documento", "data_vacina", "codigo_lote_vacina", "status_documento",
    "codigo_paciente", "tipo_sexo_paciente", "numero_idade_paciente", "numero_cep_paciente",
    "descricao_nacionalidade_paciente", "codigo_raca_cor_paciente", "nome_raca_cor_paciente",
    "codigo_etnia_indigena_paciente", "nome_etnia_indigena_paciente",
    "codigo_municipio_paciente", "nome_municipio_paciente", "sigla_uf_paciente", "nome_uf_paciente",
    "codigo_cnes_estabelecimento", "nome_razao_social_estabelecimento", "nome_fantasia_estalecimento",
    "codigo_municipio_estabelecimento", "nome_municipio_estabelecimento",
    "sigla_uf_estabelecimento", "nome_uf_estabelecimento",
    "codigo_tipo_estabelecimento", "descricao_tipo_estabelecimento",
    "codigo_natureza_estabelecimento", "descricao_natureza_estabelecimento",
    "codigo_vacina", "descricao_vacina", "sigla_vacina",
    "codigo_vacina_fabricante", "descricao_vacina_fabricante",
    "codigo_vacina_grupo_atendimento", "descricao_vacina_grupo_atendimento",
    "codigo_vacina_categoria_atendimento", "descricao_vacina_categoria_atendimento",
    "codigo_dose_vacina", "descricao_dose_vacina",
    "codigo_local_aplicacao", "descricao_local_aplicacao",
    "codigo_via_administracao", "descricao_via_administracao",
    "codigo_estrategia_vacinacao", "descricao_estrategia_vacinacao",
    "codigo_condicao_maternal", "descricao_condicao_maternal",
    "codigo_origem_registro", "descricao_origem_registro",
    "codigo_sistema_origem", "descricao_sistema_origem",
)

# Fields the feed also carries but no load uses; snapshots keep them.
EXTRA_FIELDS: tuple[str, ...] = ("data_importacao", "codigo_pais_paciente", "nome_pais_paciente")

ORDER_COLUMN = "_ord"
ROLE_COLUMN = "_role"
RANK_COLUMN = "_rank"

# Every record field is read as text: codes keep leading zeros and never depend on inference.
RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

# A flat record as stored in ``dose_records``: arrival order, the 51 fields, the 3 extras.
FLAT_SCHEMA = T.StructType(
    [T.StructField(ORDER_COLUMN, T.LongType(), True)]
    + [T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS + EXTRA_FIELDS]
)

# The page envelope of the feed.
PAGE_MEMBER = "doses_aplicadas_pni"

# Placeholder body-site description meaning "no record in the source system".
NO_RECORD_SITE = "Sem registro no sistema de informação de origem"

# Default city of the dashboard's city variants.
DEFAULT_CITY = "BELO HORIZONTE"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    """One warehouse table.

    ``roles`` lists one mapping ``{target column: record field}`` per role. With several
    roles the earlier role always wins, whatever the arrival order (the patient side of a
    municipality beats its facility side). The first column of each mapping is the key.
    """

    name: str
    roles: tuple[tuple[tuple[str, str], ...], ...]
    role_names: tuple[str, ...] = ("registro",)
    types: tuple[tuple[str, T.DataType], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(t for t, _ in self.roles[0])

    @property
    def key(self) -> str:
        return self.roles[0][0][0]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.types).get(column, T.StringType())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, self.type_of(c), True) for c in self.columns])


def _lookup(name: str, code_field: str, description_field: str) -> TableSpec:
    return TableSpec(name, ((("codigo", code_field), ("descricao", description_field)),))


# The 14 code lookups: table name, code field, description field.
LOOKUPS: tuple[TableSpec, ...] = (
    _lookup("RacaCor", "codigo_raca_cor_paciente", "nome_raca_cor_paciente"),
    _lookup("EtniaIndigena", "codigo_etnia_indigena_paciente", "nome_etnia_indigena_paciente"),
    _lookup("Fabricante", "codigo_vacina_fabricante", "descricao_vacina_fabricante"),
    _lookup("DoseVacina", "codigo_dose_vacina", "descricao_dose_vacina"),
    _lookup("GrupoAtendimento", "codigo_vacina_grupo_atendimento", "descricao_vacina_grupo_atendimento"),
    _lookup("CategoriaAtendimento", "codigo_vacina_categoria_atendimento",
            "descricao_vacina_categoria_atendimento"),
    _lookup("TipoEstabelecimento", "codigo_tipo_estabelecimento", "descricao_tipo_estabelecimento"),
    _lookup("NaturezaEstabelecimento", "codigo_natureza_estabelecimento",
            "descricao_natureza_estabelecimento"),
    _lookup("LocalAplicacao", "codigo_local_aplicacao", "descricao_local_aplicacao"),
    _lookup("ViaAdministracao", "codigo_via_administracao", "descricao_via_administracao"),
    _lookup("EstrategiaVacinacao", "codigo_estrategia_vacinacao", "descricao_estrategia_vacinacao"),
    _lookup("CondicaoMaternal", "codigo_condicao_maternal", "descricao_condicao_maternal"),
    _lookup("OrigemRegistro", "codigo_origem_registro", "descricao_origem_registro"),
    _lookup("SistemaOrigem", "codigo_sistema_origem", "descricao_sistema_origem"),
)

PATIENT_ROLE = "paciente"
FACILITY_ROLE = "estabelecimento"

UF = TableSpec(
    "UF",
    (
        (("sigla", "sigla_uf_paciente"), ("nome", "nome_uf_paciente")),
        (("sigla", "sigla_uf_estabelecimento"), ("nome", "nome_uf_estabelecimento")),
    ),
    role_names=(PATIENT_ROLE, FACILITY_ROLE),
)

MUNICIPIO = TableSpec(
    "Municipio",
    (
        (("codigo", "codigo_municipio_paciente"), ("nome", "nome_municipio_paciente"),
         ("uf_sigla", "sigla_uf_paciente")),
        (("codigo", "codigo_municipio_estabelecimento"), ("nome", "nome_municipio_estabelecimento"),
         ("uf_sigla", "sigla_uf_estabelecimento")),
    ),
    role_names=(PATIENT_ROLE, FACILITY_ROLE),
    foreign_keys=(ForeignKey("uf_sigla", "UF", "sigla"),),
)

PACIENTE = TableSpec(
    "Paciente",
    ((
        ("id", "codigo_paciente"), ("sexo", "tipo_sexo_paciente"), ("idade", "numero_idade_paciente"),
        ("cep", "numero_cep_paciente"), ("nacionalidade", "descricao_nacionalidade_paciente"),
        ("raca_cor_fk", "codigo_raca_cor_paciente"), ("municipio_fk", "codigo_municipio_paciente"),
        ("etnia_indigena_fk", "codigo_etnia_indigena_paciente"),
    ),),
    types=(("idade", T.IntegerType()),),
    foreign_keys=(
        ForeignKey("raca_cor_fk", "RacaCor", "codigo"),
        ForeignKey("municipio_fk", "Municipio", "codigo"),
        ForeignKey("etnia_indigena_fk", "EtniaIndigena", "codigo"),
    ),
)

ESTABELECIMENTO = TableSpec(
    "Estabelecimento",
    ((
        ("id", "codigo_cnes_estabelecimento"), ("razao_social", "nome_razao_social_estabelecimento"),
        ("nome_fantasia", "nome_fantasia_estalecimento"),
        ("municipio_fk", "codigo_municipio_estabelecimento"),
        ("tipo_fk", "codigo_tipo_estabelecimento"), ("natureza_fk", "codigo_natureza_estabelecimento"),
    ),),
    foreign_keys=(
        ForeignKey("municipio_fk", "Municipio", "codigo"),
        ForeignKey("tipo_fk", "TipoEstabelecimento", "codigo"),
        ForeignKey("natureza_fk", "NaturezaEstabelecimento", "codigo"),
    ),
)

VACINA = TableSpec(
    "Vacina",
    ((
        ("id", "codigo_vacina"), ("descricao", "descricao_vacina"), ("sigla", "sigla_vacina"),
        ("fabricante_fk", "codigo_vacina_fabricante"),
        ("grupo_atendimento_fk", "codigo_vacina_grupo_atendimento"),
        ("categoria_atendimento_fk", "codigo_vacina_categoria_atendimento"),
    ),),
    foreign_keys=(
        ForeignKey("fabricante_fk", "Fabricante", "codigo"),
        ForeignKey("grupo_atendimento_fk", "GrupoAtendimento", "codigo"),
        ForeignKey("categoria_atendimento_fk", "CategoriaAtendimento", "codigo"),
    ),
)

APLICACAO = TableSpec(
    "Aplicacao",
    ((
        ("id", "codigo_documento"), ("data_aplicacao", "data_vacina"), ("lote", "codigo_lote_vacina"),
        ("status_documento", "status_documento"), ("paciente_fk", "codigo_paciente"),
        ("vacina_fk", "codigo_vacina"), ("estabelecimento_fk", "codigo_cnes_estabelecimento"),
        ("dose_fk", "codigo_dose_vacina"), ("local_aplicacao_fk", "codigo_local_aplicacao"),
        ("via_administracao_fk", "codigo_via_administracao"),
        ("estrategia_fk", "codigo_estrategia_vacinacao"),
        ("condicao_maternal_fk", "codigo_condicao_maternal"),
        ("origem_registro_fk", "codigo_origem_registro"),
        ("sistema_origem_fk", "codigo_sistema_origem"),
    ),),
    foreign_keys=(
        ForeignKey("paciente_fk", "Paciente", "id"),
        ForeignKey("vacina_fk", "Vacina", "id"),
        ForeignKey("estabelecimento_fk", "Estabelecimento", "id"),
        ForeignKey("dose_fk", "DoseVacina", "codigo"),
        ForeignKey("local_aplicacao_fk", "LocalAplicacao", "codigo"),
        ForeignKey("via_administracao_fk", "ViaAdministracao", "codigo"),
        ForeignKey("estrategia_fk", "EstrategiaVacinacao", "codigo"),
        ForeignKey("condicao_maternal_fk", "CondicaoMaternal", "codigo"),
        ForeignKey("origem_registro_fk", "OrigemRegistro", "codigo"),
        ForeignKey("sistema_origem_fk", "SistemaOrigem", "codigo"),
    ),
)

# The warehouse in the load's table order: 16 dimensions, 3 entities, the fact.
WAREHOUSE: tuple[TableSpec, ...] = (
    LOOKUPS[0], LOOKUPS[1], UF, MUNICIPIO, *LOOKUPS[2:], PACIENTE, ESTABELECIMENTO, VACINA, APLICACAO,
)
SPECS: dict[str, TableSpec] = {s.name: s for s in WAREHOUSE}


@dataclass(frozen=True)
class StoredTable:
    """A table of an earlier load, as kept in the stored files (``wh_*``)."""

    file: str
    name: str
    key: str
    foreign_keys: tuple[ForeignKey, ...] = field(default=())


# The five stored tables the reports read, with the edges between them that can be checked.
STORED: tuple[StoredTable, ...] = (
    StoredTable("wh_aplicacao", "Aplicacao", "id", (
        ForeignKey("paciente_fk", "wh_paciente", "id"),
        ForeignKey("estabelecimento_fk", "wh_estabelecimento", "id"),
        ForeignKey("local_aplicacao_fk", "wh_local_aplicacao", "codigo"),
    )),
    StoredTable("wh_paciente", "Paciente", "id", (ForeignKey("municipio_fk", "wh_municipio", "codigo"),)),
    StoredTable("wh_estabelecimento", "Estabelecimento", "id",
                (ForeignKey("municipio_fk", "wh_municipio", "codigo"),)),
    StoredTable("wh_municipio", "Municipio", "codigo"),
    StoredTable("wh_local_aplicacao", "LocalAplicacao", "codigo"),
)
STORED_BY_FILE: dict[str, StoredTable] = {s.file: s for s in STORED}
