"""The energy distributor's categorical values and domain constants shared across jobs."""

# Categorical values, spelt as in the source systems. String comparisons always use exact matching.
ZONES = (
    "Val-Nord",
    "Centre-Ville",
    "Plateau-Est",
    "Rives-Sud",
    "Zone-Industrielle",
    "Coteaux-Ouest",
    "Bourg-Ancien",
    "Parc-Tertiaire",
)
SEGMENTS = ("particulier", "petit_pro", "entreprise", "collectivite")
USAGE_TYPES = ("residentiel", "professionnel", "industriel")
KVA_LEVELS = (6, 9, 12, 36, 120, 250)
HEATING_TYPES = ("electrique", "gaz", "reseau_chaleur", "autre")
METER_TYPES = ("communicant", "ancien")
CONTRACT_STATUSES = ("actif", "resilie")
SEASONS = ("Hiver", "Printemps", "Ete", "Automne")

# Individual categorical values that jobs reference directly.
RESIDENTIAL = "residentiel"
INDUSTRIAL = "industriel"
ELECTRIC_HEATING = "electrique"
LEGACY_METER = "ancien"
ACTIVE = "actif"
TERMINATED = "resilie"

# Mean outdoor temperature, in degrees Celsius, below which buildings are heated.
HEATING_BASE_CELSIUS = 17

# Default seed for random shuffling, tree ensembles and clustering.
SEED = 42
