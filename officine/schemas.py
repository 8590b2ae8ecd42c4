"""Definitions of the seven catalogue feeds and their target table schemas.

Each table's schema is derived from its feed's layout, so a field always maps to the column of the same name.
Table and column names are in French to match the publisher's terminology.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A headerless tab-separated source file and its target table.

    A feed with a `key` is upserted on that column. A feed without one is a full snapshot: it overwrites its
    table, and its rows get a sequential surrogate key in the `id` column.
    """

    name: str
    file_name: str
    layout: tuple[str, ...]
    key: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """The table's columns in order: the key or id, the remaining fields, and the load timestamp."""
        key_column = self.key or "id"
        return (
            key_column,
            *(field for field in self.layout if field != key_column),
            "updated_at",
        )

    @property
    def schema(self) -> StructType:
        type_overrides = {"id": LongType(), "updated_at": TimestampNTZType()}
        return _build_schema(
            **{name: type_overrides.get(name, StringType()) for name in self.columns}
        )


# Encoding, file names and field order of the publisher's source files.
ENCODING = "ISO-8859-1"
PRODUCTS = Feed(
    "specialites",
    "CIS_bdpm.txt",
    (
        "cis",
        "denomination",
        "forme_pharma",
        "voies_admin",
        "statut_amm",
        "type_amm",
        "etat_commercialisation",
        "date_amm",
        "statut_bdm",
        "numero_autorisation_europeenne",
        "titulaire",
        "surveillance_renforcee",
    ),
    key="cis",
)
PACKS = Feed(
    "presentations",
    "CIS_CIP_bdpm.txt",
    (
        "cis",
        "cip7",
        "libelle",
        "statut_admin",
        "etat_commercialisation",
        "date_declaration_commercialisation",
        "cip13",
        "agrement_collectivites",
        "taux_remboursement",
        "prix_sans_honoraires",
        "prix_avec_honoraires",
        "prix_honoraires",
        "indications_remboursement",
    ),
    key="cip13",
)
COMPOSITIONS = Feed(
    "compositions",
    "CIS_COMPO_bdpm.txt",
    (
        "cis",
        "designation_elem_pharma",
        "code_substance",
        "denomination_substance",
        "dosage",
        "ref_dosage",
        "nature_composant",
        "numero_liaison",
    ),
)
GROUPS = Feed(
    "generiques",
    "CIS_GENER_bdpm.txt",
    ("id_groupe", "libelle_groupe", "cis", "type_generique", "numero_tri"),
)
ALERTS = Feed("alertes", "CIS_InfoImportantes.txt", ("cis", "type_info", "lien_html"))
BENEFIT = Feed(
    "smr",
    "CIS_HAS_SMR_bdpm.txt",
    (
        "cis",
        "code_dossier_has",
        "motif_evaluation",
        "date_avis_commission",
        "valeur_smr",
        "libelle_smr",
    ),
)
ADDED_BENEFIT = Feed(
    "asmr",
    "CIS_HAS_ASMR_bdpm.txt",
    (
        "cis",
        "code_dossier_has",
        "motif_evaluation",
        "date_avis_commission",
        "valeur_asmr",
        "libelle_asmr",
    ),
)

# Listed in the order in which a refresh commits them.
FEEDS = {
    feed.name: feed
    for feed in (PRODUCTS, PACKS, COMPOSITIONS, GROUPS, ALERTS, BENEFIT, ADDED_BENEFIT)
}
KEYED_FEEDS = tuple(feed for feed in FEEDS.values() if feed.key)
SNAPSHOT_FEEDS = tuple(feed for feed in FEEDS.values() if not feed.key)
CHILD_FEEDS = tuple(feed for feed in FEEDS.values() if feed is not PRODUCTS)

# Status and type codes used in the tables.
MARKETED = "Commercialisée"
ACTIVE_SUBSTANCE = "SA"
ORIGINATOR = "0"
WITHDRAWAL = "Retrait du marché"
OK = "OK"
ERROR = "ERROR"

LOG = "scrape_log"
LOG_SCHEMA = _build_schema(
    id=LongType(),
    table_name=StringType(),
    rows_inserted=LongType(),
    status=StringType(),
    message=StringType(),
    executed_at=TimestampNTZType(),
)
CATALOGUE_SCHEMAS = {
    **{name: feed.schema for name, feed in FEEDS.items()},
    LOG: LOG_SCHEMA,
}

TABLE_SCHEMAS = {
    **CATALOGUE_SCHEMAS,
    "deliveries": _build_schema(
        delivery_id=LongType(),
        feed=StringType(),
        fetched_at=TimestampNTZType(),
        http_status=IntegerType(),
    ),
    "feed_lines": _build_schema(
        line_id=LongType(), delivery_id=LongType(), line_bytes=BinaryType()
    ),
    "user_requests": _build_schema(
        request_id=LongType(),
        route=StringType(),
        q=StringType(),
        statut=StringType(),
        etat=StringType(),
        titulaire=StringType(),
        row_limit=IntegerType(),
        row_offset=IntegerType(),
        cis=StringType(),
    ),
}


def get_feed(name: str) -> Feed:
    """Look up a feed by a user-supplied table name, raising `ValueError` if it is unknown."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed: {name}; the feeds are {', '.join(FEEDS)}")
    return FEEDS[name]
