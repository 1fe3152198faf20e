"""Writers that publish tables and files atomically."""
