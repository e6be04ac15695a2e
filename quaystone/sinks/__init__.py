"""Writers, load modes and catalog table management."""
