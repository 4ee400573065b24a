"""Customer value, purchase behaviour and identity resolution."""
