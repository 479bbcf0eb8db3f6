"""Jobs that modify a warehouse. Each can be safely interrupted at any point and restarted."""
