"""Slowly changing dimension (SCD) Type 2 logic, implemented as DataFrame transformations."""
