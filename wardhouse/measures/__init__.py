"""The CMS122 and CMS111 quality measures, with their analysis and validation reports."""
