"""Booking rules: weights, congestion, tariff, delivery-time label and city codes.

Every rule is a column expression, so pricing a billion requests is one
projection inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import chain_when, null_to_empty

# Tariff constants: default rate per chargeable kg, price per km, volumetric divisor,
# service multipliers, and the flat insurance and packing fees.
DEFAULT_RATE_PER_KG = 5000.0
PRICE_PER_KM = 1000.0
VOLUMETRIC_DIVISOR = 6000.0
SERVICE_MULTIPLIERS = {"EXPRESS": 1.5, "CARGO": 0.8}
INSURANCE_FEE = 10000.0
PACKING_FEE = 20000.0

# Congested areas (matched as lower-case substrings of the recipient's address or city)
# and their tariff multipliers.
CONGESTED_AREAS = {"kopo": 1.25, "dayeuhkolot": 1.20, "rancaekek": 1.15, "cibaduyut": 1.15}

# Delivery-time labels by service for up to 100 km / beyond; any other service gets the last.
ETA_WITHIN_KM = 100.0
ETA_LABELS = {"EXPRESS": ("1 Hari", "2 Hari"), "REGULAR": ("2-3 Hari", "3-5 Hari")}
ETA_OTHER = "5-7 Hari"

# Waybill city codes of the upper-cased sender city; BDG when the city is too short.
CITY_CODES = {"BANDUNG": "BDG", "JAKARTA": "JKT", "SURABAYA": "SUB", "SEMARANG": "SMG",
              "MEDAN": "MES", "MAKASSAR": "UPG", "YOGYAKARTA": "YRK", "DENPASAR": "DPS"}
SHORT_CITY_CODE = "BDG"


def volumetric_weight(length: Column, width: Column, height: Column) -> Column:
    return length * width * height / F.lit(VOLUMETRIC_DIVISOR)


def chargeable_weight(actual: Column, volumetric: Column) -> Column:
    """Larger of actual and volumetric weight; 1 kg only when that is zero or less."""
    kg = F.greatest(actual, volumetric)
    return F.when(kg <= 0, F.lit(1.0)).otherwise(kg)


def congestion_factor(address: Column, city: Column) -> Column:
    """Highest factor of the congested areas named in the recipient's address or city."""
    addr, town = F.lower(null_to_empty(address)), F.lower(null_to_empty(city))
    hits = [F.when(addr.contains(area) | town.contains(area), F.lit(factor))
            for area, factor in CONGESTED_AREAS.items()]
    return F.greatest(F.lit(1.0), *hits)


def service_multiplier(service: Column) -> Column:
    pairs = [(service == name, F.lit(m)) for name, m in SERVICE_MULTIPLIERS.items()]
    return chain_when(pairs, F.lit(1.0))


def tariff(rate_per_kg: Column, kg: Column, km: Column, service: Column, congestion: Column,
           insured: Column, packed: Column) -> Column:
    """(rate x kg + 1000 x km) x service multiplier x congestion + fees; no rounding."""
    subtotal = rate_per_kg * kg + F.lit(PRICE_PER_KM) * km
    fees = (F.when(F.coalesce(insured, F.lit(False)), F.lit(INSURANCE_FEE)).otherwise(0.0)
            + F.when(F.coalesce(packed, F.lit(False)), F.lit(PACKING_FEE)).otherwise(0.0))
    return subtotal * service_multiplier(service) * congestion + fees


def eta_band(service: Column, km: Column) -> Column:
    near = km <= F.lit(ETA_WITHIN_KM)
    pairs = [(service == name, F.when(near, F.lit(a)).otherwise(F.lit(b)))
             for name, (a, b) in ETA_LABELS.items()]
    return chain_when(pairs, F.lit(ETA_OTHER))


def city_code(sender_city: Column) -> Column:
    """Waybill prefix from the upper-cased, untrimmed sender city."""
    up = F.upper(null_to_empty(sender_city))
    pairs = [(up == city, F.lit(code)) for city, code in CITY_CODES.items()]
    return chain_when(pairs, F.when(F.char_length(up) >= 3, F.substring(up, 1, 3))
                      .otherwise(F.lit(SHORT_CITY_CODE)))


def base36_rank(rank: Column, width: int = 4) -> Column:
    """0-based rank in base 36 (digits 0-9A-Z), left-padded with 0 to ``width`` (never cut)."""
    digits = F.upper(F.conv(rank.cast("string"), 10, 36))
    return F.when(F.char_length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
