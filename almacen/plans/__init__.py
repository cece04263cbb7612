"""plans of the almacen library."""
