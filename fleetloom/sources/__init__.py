"""Sources: the export listing and the workbook scan."""
