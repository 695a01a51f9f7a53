"""Schema definitions for all input tables: types, keys, constraints, comments and CSV headers.

Readers, DDL and validation rules are all derived from these, and no schema is ever inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from meterworks.domain import (
    CONTRACT_STATUSES,
    HEATING_TYPES,
    KVA_LEVELS,
    METER_TYPES,
    SEGMENTS,
    USAGE_TYPES,
    ZONES,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
CELSIUS = DecimalType(4, 1)
RAW_CELSIUS = DecimalType(6, 2)
KWH = DecimalType(8, 2)
HOURLY_KWH = DecimalType(9, 3)
TOTAL_KWH = DecimalType(18, 2)
TOTAL_HOURLY_KWH = DecimalType(18, 3)


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. Nulls pass every constraint except ``required``."""

    name: str
    type: DataType
    comment: str
    required: bool = False
    max_length: int | None = None
    allowed: tuple = ()
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class Table:
    """A table definition: schema, keys and storage layout.

    ``parent`` is the table that every row must reference by foreign key. ``monthly_by`` names the date
    column used for monthly partitioning. ``csv_name`` and ``csv_header`` describe the source system's
    CSV file.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    parent: Table | None = None
    monthly_by: str | None = None
    csv_name: str | None = None
    csv_header: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def commented_schema(self) -> StructType:
        return StructType(
            [
                StructField(f.name, f.type, metadata={"comment": f.comment})
                for f in self.fields
            ]
        )

    @property
    def text_key(self) -> str:
        """The name of the string column in the primary key."""
        return next(name for name in self.key if self.field(name).type == TEXT)

    @property
    def date_key(self) -> str | None:
        """The name of the date column in the primary key, or None if there is none."""
        return next((name for name in self.key if self.field(name).type == DATE), None)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


CUSTOMERS = Table(
    "customers",
    "Holders of supply contracts",
    (
        Field("customer_id", TEXT, "Customer number", required=True, max_length=10),
        Field(
            "segment",
            TEXT,
            "Commercial segment",
            required=True,
            max_length=20,
            allowed=SEGMENTS,
        ),
        Field("town", TEXT, "Town of the premises", required=True, max_length=50),
        Field(
            "postal_code",
            TEXT,
            "Postal code, with its leading zeros",
            required=True,
            max_length=10,
        ),
        Field("joined_on", DATE, "Start of the first contract"),
        Field(
            "household_size", INT, "People living there, for households", bounds=(1, 5)
        ),
        Field("area_m2", INT, "Floor area in square metres"),
    ),
    key=("customer_id",),
)

METERS = Table(
    "meters",
    "Delivery points and their contracts",
    (
        Field("meter_id", TEXT, "Delivery point number", required=True, max_length=12),
        Field(
            "customer_id", TEXT, "Holder of the contract", required=True, max_length=10
        ),
        Field(
            "zone_name",
            TEXT,
            "Network zone",
            required=True,
            max_length=30,
            allowed=ZONES,
        ),
        Field(
            "usage_type",
            TEXT,
            "Kind of site",
            required=True,
            max_length=20,
            allowed=USAGE_TYPES,
        ),
        Field("kva", INT, "Subscribed power in kVA", required=True, allowed=KVA_LEVELS),
        Field(
            "heating_type",
            TEXT,
            "How the site is heated",
            max_length=20,
            allowed=HEATING_TYPES,
        ),
        Field(
            "meter_type",
            TEXT,
            "Remote or hand-read",
            required=True,
            max_length=20,
            allowed=METER_TYPES,
        ),
        Field("installed_on", DATE, "Day of installation"),
        Field(
            "contract_status",
            TEXT,
            "Running or ended",
            required=True,
            max_length=20,
            allowed=CONTRACT_STATUSES,
        ),
    ),
    key=("meter_id",),
    parent=CUSTOMERS,
)

WEATHER = Table(
    "weather",
    "Daily weather of each zone",
    (
        Field("observed_on", DATE, "Day observed", required=True),
        Field(
            "zone_name",
            TEXT,
            "Network zone",
            required=True,
            max_length=50,
            allowed=ZONES,
        ),
        Field("temp_mean", CELSIUS, "Mean temperature in degrees Celsius"),
        Field("temp_min", CELSIUS, "Lowest temperature in degrees Celsius"),
        Field("temp_max", CELSIUS, "Highest temperature in degrees Celsius"),
        Field("hdd", CELSIUS, "Heating degree days"),
    ),
    key=("observed_on", "zone_name"),
)

READINGS = Table(
    "readings",
    "Daily energy of each meter",
    (
        Field("meter_id", TEXT, "Meter that was read", required=True, max_length=12),
        Field("read_on", DATE, "Day of consumption", required=True),
        Field("kwh", KWH, "Energy of the day in kWh"),
        Field(
            "zone_name",
            TEXT,
            "Zone as sent with the reading",
            max_length=50,
            allowed=ZONES,
        ),
    ),
    key=("meter_id", "read_on"),
    parent=METERS,
    monthly_by="read_on",
)

# In dependency order: parent tables come before their children.
STORE_TABLES = (CUSTOMERS, METERS, WEATHER, READINGS)

LINE_NO = Field(
    "line_no", BIGINT, "Position in the delivery, unique and rising in file order"
)

RAW_CUSTOMERS = Table(
    "raw_customers",
    "Customers as delivered",
    (LINE_NO, *CUSTOMERS.fields),
    key=CUSTOMERS.key,
    csv_name="clients.csv",
    csv_header="id_client,segment,commune,code_postal,date_entree,nb_personnes_foyer,surface_m2",
)

RAW_METERS = Table(
    "raw_meters",
    "Meters as delivered",
    (LINE_NO, *METERS.fields),
    key=METERS.key,
    csv_name="compteurs.csv",
    csv_header=(
        "id_pdl,id_client,zone,type_client,puissance_souscrite_kva,type_chauffage,type_compteur,"
        "date_pose,statut"
    ),
)

TEMPERATURE_COLUMNS = ("temp_mean", "temp_min", "temp_max")

RAW_WEATHER = Table(
    "raw_weather",
    "Weather as delivered: unrounded and without degree days",
    (
        LINE_NO,
        *(WEATHER.field(name) for name in WEATHER.key),
        *(
            replace(WEATHER.field(name), type=RAW_CELSIUS)
            for name in TEMPERATURE_COLUMNS
        ),
    ),
    key=WEATHER.key,
    csv_name="meteo.csv",
    csv_header="date,zone,temp_moyenne_c,temp_min_c,temp_max_c",
)

RAW_READINGS = Table(
    "raw_readings",
    "Readings as delivered: the energy is whatever text the meter sent",
    (
        LINE_NO,
        *(
            replace(field, type=TEXT) if field.name == "kwh" else field
            for field in READINGS.fields
        ),
    ),
    key=READINGS.key,
    csv_name="releves_consommation.csv",
    csv_header="id_pdl,date,consommation_kwh,zone",
)

# Maps each store table to its raw source table.
RAW_TABLE_BY_STORE_TABLE = {
    CUSTOMERS: RAW_CUSTOMERS,
    METERS: RAW_METERS,
    WEATHER: RAW_WEATHER,
    READINGS: RAW_READINGS,
}

HOURLY_READINGS = Table(
    "hourly_readings",
    "Hourly messages of the meters, never cleaned",
    (
        Field("meter_id", TEXT, "Sending meter"),
        Field(
            "ts",
            TIMESTAMP_NTZ,
            "Start of the hour on the wall clock, sometimes minutes off",
        ),
        Field("kwh", HOURLY_KWH, "Energy of the hour in kWh, or a negative error code"),
    ),
    csv_name="releves_horaires_echantillon.csv",
    csv_header="id_pdl,horodatage,consommation_kwh",
)

INCIDENTS = Table(
    "incidents",
    "Outages and other network incidents",
    (
        Field("incident_id", TEXT, "Incident number"),
        Field("started_at", TIMESTAMP_NTZ, "Start on the wall clock"),
        Field("duration_min", INT, "Duration in minutes"),
        Field("zone_name", TEXT, "Zone affected"),
        Field("incident_type", TEXT, "Kind of incident"),
        Field("meters_hit", INT, "Number of meters affected"),
        Field("cause", TEXT, "Recorded cause"),
    ),
    csv_name="incidents_reseau.csv",
    csv_header="id_incident,date_debut,duree_minutes,zone,type,nb_pdl_impactes,cause",
)

COMPLAINTS = Table(
    "complaints",
    "Customer complaints with a satisfaction rating",
    (
        Field("complaint_id", BIGINT, "Complaint number"),
        Field("customer_id", TEXT, "Customer who complained"),
        Field("filed_on", DATE, "Day received"),
        Field("channel", TEXT, "Way of contact"),
        Field("rating", INT, "Satisfaction, from 1 to 5"),
        Field("message", TEXT, "Free text, which may span lines"),
    ),
    csv_name="reclamations.csv",
    csv_header="complaint_id,customer_id,filed_on,channel,rating,message",
)

FRAUD_CASES = Table(
    "fraud_cases",
    "Recorded frauds, the labels of the fraud models",
    (
        Field("meter_id", TEXT, "Meter concerned"),
        Field("detected_on", DATE, "Day of detection"),
        Field("fraud_type", TEXT, "Kind of fraud"),
        Field("case_status", TEXT, "State of the case"),
    ),
    csv_name="cas_fraude_confirmes.csv",
    csv_header="id_pdl,date_detection,type_fraude,statut",
)

SIDE_TABLES = (HOURLY_READINGS, INCIDENTS, COMPLAINTS, FRAUD_CASES)


def with_source_names(table: Table) -> Table:
    """Return a store table definition with the source database's table and column names, which follow its CSVs."""
    raw_table = RAW_TABLE_BY_STORE_TABLE[table]
    names = dict(
        zip(raw_table.columns[1:], raw_table.csv_header.split(","), strict=True)
    ) | {"hdd": "dju_chauffage"}
    return Table(
        raw_table.csv_name.removesuffix(".csv"),
        table.comment,
        tuple(replace(field, name=names[field.name]) for field in table.fields),
        key=tuple(names[name] for name in table.key),
    )
