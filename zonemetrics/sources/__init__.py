"""Readers and writers: Parquet tables in file order, CSV variants, archives, feeds, snapshots."""
