"""Laboratory calculations, implemented as DataFrame transformations."""
