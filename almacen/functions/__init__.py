"""functions of the almacen library."""
