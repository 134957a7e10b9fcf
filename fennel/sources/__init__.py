"""Readers and validators: raw tables and text lines in, typed fact tables out."""
