"""Readers and writers: delivered CSV event files, CSV exports and the
warehouse tables of the star schema."""
