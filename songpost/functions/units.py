"""Temperature conversions."""

from pyspark.sql import Column

ZERO_CELSIUS_IN_KELVIN = 273.15


def kelvin_to_celsius(kelvin: Column) -> Column:
    return kelvin - ZERO_CELSIUS_IN_KELVIN


def celsius_to_fahrenheit(celsius: Column) -> Column:
    return celsius * 9 / 5 + 32


def kelvin_to_fahrenheit(kelvin: Column) -> Column:
    return celsius_to_fahrenheit(kelvin_to_celsius(kelvin))
