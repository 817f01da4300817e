"""Readers for landed inputs: XML snapshots, monthly history, landed files and portal pages."""
