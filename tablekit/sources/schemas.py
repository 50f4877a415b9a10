"""Declared schemas of the workload's files.

Declaring a schema spares the extra pass that type inference makes over
every file, and pins the types whatever values a given file happens to hold.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 61 columns of the yearly flight CSV, in file order.
FLIGHTS_DDL = """
FlightDate DATE, Airline STRING, Origin STRING, Dest STRING, Cancelled BOOLEAN,
Diverted BOOLEAN, CRSDepTime INT, DepTime DOUBLE, DepDelayMinutes DOUBLE, DepDelay DOUBLE,
ArrTime DOUBLE, ArrDelayMinutes DOUBLE, AirTime DOUBLE, CRSElapsedTime DOUBLE,
ActualElapsedTime DOUBLE, Distance DOUBLE, Year INT, Quarter INT, Month INT, DayofMonth INT,
DayOfWeek INT, Marketing_Airline_Network STRING, Operated_or_Branded_Code_Share_Partners STRING,
DOT_ID_Marketing_Airline BIGINT, IATA_Code_Marketing_Airline STRING,
Flight_Number_Marketing_Airline INT, Operating_Airline STRING, DOT_ID_Operating_Airline BIGINT,
IATA_Code_Operating_Airline STRING, Tail_Number STRING, Flight_Number_Operating_Airline INT,
OriginAirportID BIGINT, OriginAirportSeqID BIGINT, OriginCityMarketID BIGINT,
OriginCityName STRING, OriginState STRING, OriginStateFips BIGINT, OriginStateName STRING,
OriginWac BIGINT, DestAirportID BIGINT, DestAirportSeqID BIGINT, DestCityMarketID BIGINT,
DestCityName STRING, DestState STRING, DestStateFips BIGINT, DestStateName STRING, DestWac BIGINT,
DepDel15 DOUBLE, DepartureDelayGroups DOUBLE, DepTimeBlk STRING, TaxiOut DOUBLE, WheelsOff DOUBLE,
WheelsOn DOUBLE, TaxiIn DOUBLE, CRSArrTime INT, ArrDelay DOUBLE, ArrDel15 DOUBLE,
ArrivalDelayGroups DOUBLE, ArrTimeBlk STRING, DistanceGroup INT, DivAirportLandings DOUBLE
"""

# The passenger manifest, in file order.
PASSENGERS_DDL = """
PassengerId BIGINT, Survived INT, Pclass INT, Name STRING, Sex STRING, Age DOUBLE, SibSp INT,
Parch INT, Ticket STRING, Fare DOUBLE, Cabin STRING, Embarked STRING
"""

# Used-car adverts, in file order.
CAR_LISTINGS_DDL = """
brand STRING, model STRING, year INT, price DOUBLE, transmission STRING, mileage DOUBLE,
fuelType STRING, engineSize DOUBLE
"""


_TYPES: dict[str, DataType] = {
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "DOUBLE": DoubleType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "STRING": StringType(),
}


def schema_of(columns: str) -> StructType:
    """A StructType from a comma-separated list of ``name TYPE`` pairs (nullable columns)."""
    fields = []
    for pair in columns.split(","):
        name, type_name = pair.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)


FLIGHTS_SCHEMA = schema_of(FLIGHTS_DDL)
PASSENGERS_SCHEMA = schema_of(PASSENGERS_DDL)
CAR_LISTINGS_SCHEMA = schema_of(CAR_LISTINGS_DDL)


def positional(schema: StructType) -> StructType:
    """The same types under positional names _c0, _c1, ..."""
    return StructType(
        [f.__class__(f"_c{i}", f.dataType, f.nullable) for i, f in enumerate(schema.fields)]
    )
