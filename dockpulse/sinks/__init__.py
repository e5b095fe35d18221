"""Result sinks."""

from dockpulse.sinks.delimited import read_lines, write_delimited

__all__ = ["read_lines", "write_delimited"]
