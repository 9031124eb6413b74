"""Declarative description of a periodic delimited feed.

A ``FeedSpec`` holds everything the layers need to know about one feed: the
canonical field names of its landing files, which fields are required, how
event dates, times, phones, tax IDs and amounts are written, and which
business columns Silver and Gold derive from them.  Operators take a spec
instead of hard-coding names, so another feed of the same shape is a new
preset, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Technical (lineage) columns start with an underscore.  Hashing and trimming
# skip them.
PERIOD = "_period"
SOURCE_FILE = "_source_file"
INGESTION_TS = "_ingestion_ts"
EVENT_DATE = "_event_date"
EVENT_TS = "_event_ts"
RECORD_HASH = "_record_hash"
RUN_ID = "_run_id"
# Name of the raw field that holds the row's tax ID in its own file.
TAX_ID_SOURCE = "_tax_id_source"


@dataclass(frozen=True)
class FeedSpec:
    """What a feed looks like and how its layers are derived."""

    name: str
    # Canonical field names, in the order reports and exports list them.
    fields: tuple[str, ...]
    required: tuple[str, ...]
    phone_field: str
    date_field: str
    time_field: str
    # Strict text forms of the event date (dd/MM/yyyy) and time (HH:mm).
    date_regex: str
    time_regex: str
    # Phone: keep digits; drop ``country_code`` from a number of
    # ``len(country_code) + phone_length`` digits.
    country_code: str
    phone_length: int
    # Tax ID aliases in precedence order: the first one a file carries wins.
    tax_id_fields: tuple[str, ...]
    tax_id_length: int
    # Raw money field -> Silver column, typed as decimal(18, money_scale).
    money: tuple[tuple[str, str], ...]
    money_scale: int
    # Raw text field -> Silver column (trimmed, case and Unicode kept).
    text: tuple[tuple[str, str], ...]
    # Silver columns that become the entity and channel dimensions.
    entity_column: str = "entity"
    channel_column: str = "channel"
    amount_column: str = "amount_total"
    # Latest-row deduplication keys.
    raw_key: tuple[str, ...] = field(default=())
    status_column: str = "status"

    @property
    def money_columns(self) -> tuple[str, ...]:
        return tuple(c for _, c in self.money)

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(c for _, c in self.text)


# The monthly line-cancellations report a telecom operator sends to its
# commission team.  Field names as they appear in the operator's export.
CANCELLATIONS = FeedSpec(
    name="cancellations",
    fields=(
        "TELF_CLIENTE", "FECHA", "HORA", "CLIENTE", "NOMBRE_CLIENTE",
        "RUC_ENTIDAD", "RUC", "ENTIDAD", "CANAL", "ESTADO", "USUARIO",
        "EJECUTIVO", "COD_PDV", "MONTO_OPERADOR", "MONTO_RP", "MONTO_RETAIL",
        "MONTO_TOTAL", "TOTAL", "OBSERVACION",
    ),
    required=("TELF_CLIENTE", "FECHA", "HORA"),
    phone_field="TELF_CLIENTE",
    date_field="FECHA",
    time_field="HORA",
    date_regex=r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    time_regex=r"^[0-9]{2}:[0-9]{2}$",
    country_code="51",
    phone_length=9,
    tax_id_fields=("RUC", "RUC_ENTIDAD"),
    tax_id_length=11,
    money=(
        ("MONTO_TOTAL", "amount_total"),
        ("MONTO_OPERADOR", "amount_operator"),
        ("MONTO_RP", "amount_rp"),
        ("MONTO_RETAIL", "amount_retail"),
        ("TOTAL", "total"),
    ),
    money_scale=2,
    text=(
        ("ENTIDAD", "entity"),
        ("CANAL", "channel"),
        ("ESTADO", "status"),
        ("USUARIO", "user_name"),
        ("EJECUTIVO", "agent"),
        ("NOMBRE_CLIENTE", "customer_name"),
        ("CLIENTE", "customer"),
    ),
    raw_key=("TELF_CLIENTE",),
)
