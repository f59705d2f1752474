"""Named jobs: each reads a data folder and runs one report or transform."""
