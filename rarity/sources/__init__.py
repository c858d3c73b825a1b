"""Readers that turn raw tables and text lines into typed, validated inputs."""

from rarity.sources.tables import read_table

__all__ = ["read_table"]
