"""Readers for the warehouse tables and landed vendor payloads."""
