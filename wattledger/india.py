"""Configuration for India's grid, used by the CLI by default."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattledger import schemas
from wattledger.operators import names
from wattledger.schemas import DEFAULT_FEED

GRID_CODE = "IN"

# States and territories by grid region. A new warehouse assigns state IDs in this order.
REGIONS = {
    "NR": (
        "Chandigarh",
        "Delhi",
        "Haryana",
        "Himachal Pradesh",
        "Jammu and Kashmir and Ladakh",
        "Punjab",
        "Rajasthan",
        "Uttar Pradesh",
        "Uttarakhand",
    ),
    "WR": (
        "Chhattisgarh",
        "Dadra and Nagar Haveli",
        "Daman and Diu",
        "Goa",
        "Gujarat",
        "Madhya Pradesh",
        "Maharashtra",
    ),
    "SR": (
        "Andhra Pradesh",
        "Karnataka",
        "Kerala",
        "Puducherry",
        "Tamil Nadu",
        "Telangana",
    ),
    "ER": ("Bihar", "Jharkhand", "Odisha", "Sikkim", "West Bengal"),
    "NER": (
        "Arunachal Pradesh",
        "Assam",
        "Manipur",
        "Meghalaya",
        "Mizoram",
        "Nagaland",
        "Tripura",
    ),
}

# Entries in REGIONS that are union territories.
TERRITORIES = (
    "Chandigarh",
    "Dadra and Nagar Haveli",
    "Daman and Diu",
    "Delhi",
    "Jammu and Kashmir and Ladakh",
    "Puducherry",
)

# State name aliases per source, non-state entities in the historical data (a utility and a
# factory), and the one label that differs on pre-2019 maps.
NAME_RULES = {
    names.HISTORY_ALIAS: {
        "HP": "Himachal Pradesh",
        "MP": "Madhya Pradesh",
        "ER Odisha": "Odisha",
        "NR UP": "Uttar Pradesh",
        "SR Karnataka": "Karnataka",
        "NER Meghalaya": "Meghalaya",
        "WR Maharashtra": "Maharashtra",
        "DD": "Daman and Diu",
        "DNH": "Dadra and Nagar Haveli",
        "J&K(UT) & Ladakh(UT)": "Jammu and Kashmir and Ladakh",
    },
    names.REPORT_ALIAS: {
        "Orissa": "Odisha",
        "Pondicherry": "Puducherry",
        "Uttaranchal": "Uttarakhand",
        "NCT of Delhi": "Delhi",
        "Delhi (UT)": "Delhi",
        "J&K": "Jammu and Kashmir and Ladakh",
        "Jammu & Kashmir": "Jammu and Kashmir and Ladakh",
        "Chattisgarh": "Chhattisgarh",
    },
    names.NON_STATE: {"DVC": "DVC", "Essar steel": "Essar steel"},
    names.MAP_LABEL: {"Jammu and Kashmir and Ladakh": "Jammu and Kashmir"},
}

# Cities used as a proxy for their state's weather: (city, state, latitude, longitude).
CITIES = (
    ("Delhi", "Delhi", 28.6139, 77.2090),
    ("Mumbai", "Maharashtra", 19.0760, 72.8777),
    ("Chennai", "Tamil Nadu", 13.0827, 80.2707),
    ("Kolkata", "West Bengal", 22.5726, 88.3639),
    ("Bengaluru", "Karnataka", 12.9716, 77.5946),
    ("Ahmedabad", "Gujarat", 23.0225, 72.5714),
    ("Lucknow", "Uttar Pradesh", 26.8467, 80.9462),
    ("Bhubaneswar", "Odisha", 20.2961, 85.8245),
)

_REGION_BY_STATE = {
    name: region for region, states in REGIONS.items() for name in states
}
_ID_BY_STATE = {name: state_id for state_id, name in enumerate(_REGION_BY_STATE, 1)}


@dataclass(frozen=True)
class India:
    """Provides the three configuration tables through the same interface as `Snapshot`."""

    spark: SparkSession

    @property
    def roster(self) -> DataFrame:
        """The master list of states."""
        states = [
            (_ID_BY_STATE[name], name, GRID_CODE, region, name in TERRITORIES)
            for name, region in _REGION_BY_STATE.items()
        ]
        return self.spark.createDataFrame(states, schemas.STATE_ROSTER)

    @property
    def rules(self) -> DataFrame:
        """Name mapping rules for aliases, map labels and non-state entities."""
        rules = [
            (raw, kind, target)
            for kind, mapping in NAME_RULES.items()
            for raw, target in mapping.items()
        ]
        return self.spark.createDataFrame(rules, schemas.NAME_RULES)

    @property
    def cities(self) -> DataFrame:
        """The weather cities, with the state IDs that a new warehouse would assign."""
        cities = [
            (city, DEFAULT_FEED, lat, lon, _ID_BY_STATE[state_name], state_name)
            for city, state_name, lat, lon in CITIES
        ]
        return self.spark.createDataFrame(cities, schemas.WEATHER_CITIES)
