"""Whole jobs (load, rebuild, publish, score) and per-folder query runners."""
