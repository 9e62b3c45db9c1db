"""Writers: append, full overwrite and partition replacement."""
