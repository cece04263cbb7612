"""operators of the almacen library."""
