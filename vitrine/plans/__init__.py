"""Pure DataFrame plans: cleansing rules, reports and analyses."""
