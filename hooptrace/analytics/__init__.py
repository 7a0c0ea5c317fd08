"""Basketball analytics implemented as DataFrame transformations."""
