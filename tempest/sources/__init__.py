"""Readers and writers for the weather tables."""

from tempest.sources.grid import PRECIP_GRID_SCHEMA, read_precip_grid
from tempest.sources.observations import OBSERVATION_SCHEMA, read_observations, read_observation_table
from tempest.sources.stations import STATION_LAYOUT, parse_station_lines, read_stations
from tempest.sources.tables import load_table, read_table, table_path

__all__ = [
    "OBSERVATION_SCHEMA",
    "PRECIP_GRID_SCHEMA",
    "STATION_LAYOUT",
    "load_table",
    "parse_station_lines",
    "read_observation_table",
    "read_observations",
    "read_precip_grid",
    "read_stations",
    "read_table",
    "table_path",
]
