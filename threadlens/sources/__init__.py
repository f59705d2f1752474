"""Inputs: table and stream readers, message decoding and dump normalisation."""
