"""Extract visible text from HTML pages, with a layout similar to a text-mode browser's."""
