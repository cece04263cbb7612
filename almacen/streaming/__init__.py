"""streaming of the almacen library."""
